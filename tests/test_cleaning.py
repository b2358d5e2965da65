"""Repairs of the data against plain Python, on small made-up tables and on the test data."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from helpers import log
from strata.operators.similar import similar_names
from strata.plans import cleaning, sync
from strata.schemas import LOG_TABLES
from strata.sources.tables import read_table


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def nearly_equal(names: set[tuple[str, str]]) -> set[tuple]:
    """All pairs of names compared one by one."""
    texts = {(label, name): " ".join(name.split()).lower() for label, name in names if name and name.split()}
    out = set()
    for (label, a), x in texts.items():
        for (other, b), y in texts.items():
            if label == other and a.encode() < b.encode() and abs(len(x) - len(y)) < 3:
                distance = edits(x, y)
                if distance <= min(2, max(len(x), len(y)) // 5):
                    out.add((label, a, b, distance))
    return out


def test_similar_names_equal_all_pairs(spark):
    names = ["Algebra", "algebra ", "ALGEBRA", "Algebr", "Algbera", "Geometry", "Geometri", "Geometries", "Geometric", "Gometries", "abcd",
             "abce", "abcde", "abcdef", "abxdef", "ab", "ab ", "", " ", None, "一元二次方程", "一元二次方程式", "一元一次方程", "linear  equations",
             "Linear equation", "linearequation", "Book-Chapter 1", "Book-Chapter 2", "Book-Chapter 12", "Book-Chapter 123", "book-chapter"]
    rows = [(label, name) for label in ("Tag", "Concept") for name in names] + [("Tag", "Algebra"), ("Concept", "x" * 200), ("Concept", "x" * 199)]
    found = similar_names(spark.createDataFrame(rows, "label string, name string")).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == nearly_equal(set(rows))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_similar_tags_and_catalogue_names(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    newest = {}
    for r in sorted(read_table(spark, root, "tags").collect(), key=lambda r: r["sync_id"]):
        newest[r["id"]] = r["name"]
    names = {("Tag", name) for name in newest.values()}
    for r in read_table(spark, root, "question_bank").dropna().collect():
        path = [f"{r['textbook_version']}-{r['textbook']}", r["chapter"], r["subchapter"]]
        names |= {("TextBook", path[0]), ("Chapter", "-".join(path[:2])), ("SubChapter", "-".join(path)), ("Concept", r["knowledge_point"])}
    assert {tuple(r) for r in cleaning.similar_names(spark, root).collect()} == nearly_equal(names)


def accounts_by_hand(users) -> dict[int, int]:
    """Each account's smallest linked one, by following emails until nothing changes."""
    emails: dict[str, set] = {}
    for r in users:
        key = re.sub(r"^\s+|\s+$", "", r["email"] or "").lower()
        if key and r["id"] is not None:
            emails.setdefault(key, set()).add(r["id"])
    kept = {i: i for ids in emails.values() for i in ids}
    while True:
        before = dict(kept)
        for ids in emails.values():
            for i in ids:
                kept[i] = min(kept[j] for j in ids)
        if kept == before:
            return {i: k for i, k in kept.items() if i != k}


@pytest.mark.parametrize("folder", ["made-up", "odd"])
def test_accounts_are_merged_once(spark, data_dir, tmp_path, folder):
    root, dest = f"{data_dir}/odd", str(tmp_path / "merged")
    if folder == "made-up":
        root = str(tmp_path / "logs")
        rows = {"users": [{"id": 1, "email": "a@x"}, {"id": 2, "email": " A@X　"}, {"id": 2, "email": "b@x"}, {"id": 3, "email": "b@x"},
                          {"id": 4, "email": " "}, {"id": 5, "email": " "}, {"id": None, "email": "a@x"}, {"id": 6}],
                "users_papers": [{"id": 1, "user_id": 2, "teacher_id": 3, "audit_teacher_id": 3}, {"id": 2, "user_id": 4}, {"id": 3}],
                "taggings": [{"id": 1, "taggable_type": "User", "taggable_id": 3}, {"id": 2, "taggable_type": "user", "taggable_id": 3},
                             {"id": 3, "taggable_id": 3}]}
        for table in ("users", *cleaning.USER_COLUMNS):
            log(spark, table, rows.get(table, [])).write.parquet(f"{root}/{table}.parquet")
    users = read_table(spark, root, "users").collect()
    retired = accounts_by_hand(users)
    moved, want = Counter(), {}
    for table, columns in cleaning.USER_COLUMNS.items():
        want[table] = Counter()
        for r in read_table(spark, root, table).collect():
            row = r.asDict()
            for c in columns:
                if row[c] in retired and (table != "taggings" or r["taggable_type"] == "User"):
                    moved[row[c]] += 1
                    row[c] = retired[row[c]]
            want[table][tuple(row.values())] += 1
    found = cleaning.merge_accounts(spark, root, dest).collect()
    assert sorted(map(tuple, found)) == sorted((i, kept, moved[i]) for i, kept in retired.items())
    for table, rows in want.items():
        assert Counter(map(tuple, read_table(spark, dest, table).collect())) == rows
    assert Counter(read_table(spark, dest, "users").collect()) == Counter(r for r in users if r["id"] not in retired)
    assert Counter(read_table(spark, dest, "retired_users").collect()) == Counter(r for r in users if r["id"] in retired)
    assert cleaning.merge_accounts(spark, dest, str(tmp_path / "again")).count() == 0


def test_rows_without_their_parents_are_held_back(spark, data_dir, tmp_path):
    root, dest = f"{data_dir}/odd", str(tmp_path / "load")
    accepted, want = {}, set()
    for table in cleaning.LOAD_ORDER:
        newest = {}
        for r in sorted(read_table(spark, root, table).collect(), key=lambda r: r["sync_id"]):
            newest[r["id"]] = r
        accepted[table] = set()
        for i, r in newest.items():
            faults = {"id"} if i is None else set()
            faults |= {c for child, c, parent in sync.FOREIGN_KEYS if child == table and r[c] is not None and r[c] not in accepted[parent]}
            if faults:
                want.add((table, r["sync_id"], i, tuple(sorted(faults))))
            else:
                accepted[table].add(i)
    found = cleaning.load_with_quarantine(spark, root, dest).collect()
    assert {(*tuple(r)[:3], tuple(r["reasons"])) for r in found} == want and len(found) == len(want)
    for table, ids in accepted.items():
        loaded = read_table(spark, dest, table)
        assert {r["id"] for r in loaded.select("id").collect()} == ids and loaded.columns == read_table(spark, root, table).columns
    assert sync.check_foreign_keys(spark, dest).count() == 0
    assert set(cleaning.LOAD_ORDER) <= set(LOG_TABLES)
