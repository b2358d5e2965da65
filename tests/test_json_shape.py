"""The shape of JSON text against Python's parser."""

from __future__ import annotations

import json
import random

from strata.operators.json_shape import json_shape

KINDS = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def shapes(text: str | None) -> set[tuple]:
    if text is None:
        return {((), "absent")}
    try:
        value = json.loads(text)
    except ValueError:
        return {((), "invalid")}
    out, open_values = set(), [((), value)]
    while open_values:
        path, value = open_values.pop()
        out.add((path, KINDS[type(value)]))
        inner = value.items() if isinstance(value, dict) else (("*", v) for v in value) if isinstance(value, list) else ()
        open_values += [((*path, name), v) for name, v in inner]
    return out


def test_counts_equal_a_walk_through_every_value(spark):
    rng = random.Random(2)

    def value(depth: int):
        kind = rng.choice("osnlbzf" if depth else "snbzf")
        if kind == "o":
            return {rng.choice(["a", "A", "a b", "*", "é", ""]): value(depth - 1) for _ in range(rng.randint(0, 3))}
        if kind == "l":
            return [value(depth - 1) for _ in range(rng.randint(0, 3))]
        return {"s": "x", "n": 7, "b": True, "z": None, "f": 0.5}[kind]

    texts = [json.dumps(value(4), ensure_ascii=False) for _ in range(300)]
    texts += [t[:-1] for t in texts[:40]] + [None, "", " ", "{}", "null", '{"a": 1, "a": {"b": []}}', '[[1], ["x"], [2, null]]']
    want: dict[tuple, int] = {}
    for text in texts:
        for shape in shapes(text):
            want[shape] = want.get(shape, 0) + 1
    rows = spark.createDataFrame(list(enumerate(texts)), "n long, meta string").repartition(3)
    found = json_shape(rows, "meta", "n").collect()
    assert {(tuple(r["path"]), r["type"]): r["row_count"] for r in found} == want and len(found) == len(want)


def test_no_rows_have_no_shape(spark):
    assert json_shape(spark.createDataFrame([], "n long, meta string"), "meta", "n").count() == 0
