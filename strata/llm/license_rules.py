"""Signatures of licences, in order of priority.

Patterns match texts in lower case whose words are joined by one space, as in ``apache license version 2 0``.  A heading names
a licence and, after a colon, a text that every pattern below it needs; where that doesn't occur, the patterns aren't tried.
"""

# Sentences of the licence texts themselves, and of the notices that the licences ask for.
NOTICES = """
mit: permission is hereby granted free of charge
    permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files( the software)?
mit: the above copyright notice and this permission notice
    the above copyright notice and this permission notice( including the next paragraph)? shall be included in all copies or substantial portions of the software
x11: shall not be used in advertising
    except as contained in this notice the name of the [a-z0-9 ]{1,60} shall not be used in advertising or otherwise to promote
isc: permission to use copy modify and
    permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted provided that
0bsd: permission to use copy modify and
    permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted(?! provided)
bsd-3: neither the name
    neither the names? of [a-z0-9 ]{1,80} nor the names of (its|their|the) contributors may be used to endorse or promote
bsd-4: all advertising materials mentioning
    all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-2: redistribution and use in source and binary forms
    redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
apache-2: licenses this file to you under the apache
    licenses this file to you under the apache license( version)? 2( 0)?
apache-2: apache org licenses license 2
    you may obtain a copy of the license at https? www apache org licenses license 2 0
    https? www apache org licenses license 2 0( txt| html)?
apache-2: grant of patent license subject to the terms
    grant of patent license subject to the terms and conditions of this license each contributor hereby grants to you
apache-1.1: apache software foundation
    this product includes software developed by the apache software foundation
agpl-3: gnu affero general public license
    under the terms of the gnu affero general public license as published by the free software foundation( either)? version 3
    gnu affero general public license version 3 19 november 2007
lgpl-3: gnu lesser general public license
    under the terms of the gnu lesser general public license as published by the free software foundation( either)? version 3
    gnu lesser general public license version 3 29 june 2007
lgpl-2.1: gnu lesser general public license
    under the terms of the gnu lesser general public license as published by the free software foundation( either)? version 2 1
    gnu lesser general public license version 2 1 february 1999
lgpl-2: gnu library general public license
    under the terms of the gnu library general public license as published by the free software foundation( either)? version 2
    gnu library general public license version 2 june 1991
gpl-3: gnu general public license
    under the terms of the gnu general public license as published by the free software foundation( either)? version 3
    gnu general public license version 3 29 june 2007
gpl-2: gnu general public license
    under the terms of the gnu general public license as published by the free software foundation( either)? version 2
    gnu general public license version 2 june 1991
gpl-1: gnu general public license
    under the terms of the gnu general public license as published by the free software foundation( either)? version 1
gfdl: gnu free documentation license
    permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
mpl-2: mozilla public license v
    this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2: mozilla org mpl 2 0
    https? mozilla org mpl 2 0
mpl-1.1: mozilla public license version 1
    the contents of this file are subject to the mozilla public license version 1 1
epl-2: eclipse public license
    made available under the terms of the eclipse public license( v| version)? 2( 0)?
epl-1: eclipse public license
    made available under the terms of the eclipse public license( v| version)? 1( 0)?
cddl-1: common development and distribution license
    the contents of this file are subject to the terms of( either)? the common development and distribution license
zlib: this software is provided as is without any express
    this software is provided as is without any express or implied warranty in no event will the authors be held liable
zlib: the origin of this software must not be misrepresented
    the origin of this software must not be misrepresented you must not claim that you wrote the original software
unlicense: free and unencumbered software
    this is free and unencumbered software released into the public domain
wtfpl: do what the fuck you want
    do what the fuck you want to public license
boost-1: boost software license version 1
    distributed under the boost software license version 1( 0)?
beerware: the beer ware license
    the beer ware license revision 42
cc0: creativecommons org publicdomain zero
    https? creativecommons org publicdomain zero 1 0
cc0: to the extent possible under law
    to the extent possible under law [a-z0-9 ]{1,80} waived all copyright and related or neighbou?ring rights
cc-by-nc-nd: creativecommons org licenses by nc nd
    https? creativecommons org licenses by nc nd [1-4] [05]
cc-by-nc-sa: creativecommons org licenses by nc sa
    https? creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc: creativecommons org licenses by nc
    https? creativecommons org licenses by nc [1-4] [05]
cc-by-nd: creativecommons org licenses by nd
    https? creativecommons org licenses by nd [1-4] [05]
cc-by-sa: creativecommons org licenses by sa
    https? creativecommons org licenses by sa [1-4] [05]
cc-by: creativecommons org licenses by
    https? creativecommons org licenses by [1-4] [05]
odbl: opendatacommons org licenses odbl
    https? opendatacommons org licenses odbl( 1 0)?
odc-by: opendatacommons org licenses by
    https? opendatacommons org licenses by( 1 0)?
pddl: opendatacommons org licenses pddl
    https? opendatacommons org licenses pddl( 1 0)?
proprietary: no part of this
    no part of this (publication|book|document|work|website|site) may be (reproduced|copied)
proprietary: without the prior written
    may not be (copied|reproduced|distributed|published)[a-z0-9 ]{0,80} without the prior written (permission|consent)
"""

# Statements that a work is under a licence, and machine-readable tags.
STATEMENTS = """
mit: mit license
    (released|licensed|distributed|available|published|provided) under( the terms of)? the mit license
    (this (project|software|code|work|file|package|library) )?is (under|covered by|subject to) the mit license
    (see|read) the mit license( file)?( for details)?
mit: license identifier mit
    spdx license identifier mit
apache-2: apache license
    (released|licensed|distributed|available|published|provided) under( the terms of)? the apache license( version| v)? 2( 0)?
    is (under|covered by|subject to) the apache license( version| v)? 2( 0)?
apache-2: license identifier apache 2
    spdx license identifier apache 2 0
apache-2: apache 2
    (released|licensed|distributed|available) under( the)? apache 2( 0)?( license)?
bsd-4: 4 clause bsd
    under( the terms of)? (the|a) 4 clause bsd( style)? license
bsd-3: 3 clause bsd
    under( the terms of)? (the|a) 3 clause bsd( style)? license
bsd-3: license identifier bsd 3
    spdx license identifier bsd 3 clause
bsd-2: 2 clause bsd
    under( the terms of)? (the|a) 2 clause bsd( style)? license
bsd-2: license identifier bsd 2
    spdx license identifier bsd 2 clause
bsd: bsd
    (released|licensed|distributed|available) under( the terms of)? (the|a) ((modified|new|revised|simplified) )?bsd( style)? license
    can be found in the license file[a-z0-9 ]{0,40} governed by a bsd style license
    governed by a bsd style license
agpl-3: affero general public license
    under( the terms of)? the( gnu)? affero general public license( as published by the free software foundation)?( version| v)? 3
agpl-3: agpl
    spdx license identifier agpl 3 0( only| or later)?
    (released|licensed|distributed|available) under( the)?( gnu)? (agplv3|agpl( v| version)? 3)
lgpl-3: lesser general public license
    under( the terms of)? the( gnu)? lesser general public license( version| v)? 3
lgpl-3: lgpl
    spdx license identifier lgpl 3 0( only| or later)?
    (released|licensed|distributed|available) under( the)?( gnu)? (lgplv3|lgpl( v| version)? 3)
lgpl-2.1: lesser general public license
    under( the terms of)? the( gnu)? lesser general public license( version| v)? 2 1
lgpl-2.1: lgpl
    spdx license identifier lgpl 2 1( only| or later)?
    (released|licensed|distributed|available) under( the)?( gnu)? (lgplv2 1|lgpl( v| version)? 2 1)
lgpl-2: lgpl
    spdx license identifier lgpl 2 0( only| or later)?
gpl-3: general public license
    (released|licensed|distributed|available) under( the terms of)? the( gnu)? general public license( version| v)? 3
    general public license( version| v)? 3( 0)? or( at your option)?( any)? later( version)?
gpl-3: gpl
    spdx license identifier gpl 3 0( only| or later)?
    (released|licensed|distributed|available) under( the)?( gnu)? (gplv3|gpl( v| version)? 3)
gpl-2: general public license
    (released|licensed|distributed|available) under( the terms of)? the( gnu)? general public license( version| v)? 2
    general public license( version| v)? 2( 0)? or( at your option)?( any)? later( version)?
gpl-2: gpl
    spdx license identifier gpl 2 0( only| or later)?
    (released|licensed|distributed|available) under( the)?( gnu)? (gplv2|gpl( v| version)? 2)
mpl-2: mozilla public license
    (released|licensed|distributed|available) under( the terms of)? the mozilla public license( version| v)? 2( 0)?
mpl-2: license identifier mpl
    spdx license identifier mpl 2 0
mpl-1.1: mozilla public license
    (released|licensed|distributed|available) under( the terms of)? the mozilla public license( version| v)? 1 1
epl-2: eclipse public license
    (released|licensed|distributed|available) under( the terms of)? the eclipse public license( version| v)? 2( 0)?
epl-2: license identifier epl
    spdx license identifier epl 2 0
isc: isc
    (released|licensed|distributed|available) under( the terms of)? the isc license
    spdx license identifier isc
zlib: zlib
    (released|licensed|distributed|available) under( the terms of)? the zlib( libpng)? license
    spdx license identifier zlib
boost-1: boost software license
    (released|licensed|distributed|available) under( the terms of)? the boost software license
boost-1: license identifier bsl
    spdx license identifier bsl 1 0
unlicense: unlicense
    (released|licensed|dedicated|available) under( the terms of)? the unlicense
    spdx license identifier unlicense
artistic-2: artistic license
    under( the terms of)? the artistic license( version| v)? 2( 0)?
artistic-1: artistic license
    under( the terms of)? the artistic license( version| v)? 1( 0)?
perl: same terms as perl
    under the same terms as perl( 5)? itself
python-2: python software foundation license
    under( the terms of)? the python software foundation license( version 2)?
ofl-1.1: open font license
    licensed under the sil open font license( version 1 1)?
eupl-1.2: european union public licen
    under( the terms of)? the european union public licen[cs]e( version| v)?( 1 2)?
upl-1: universal permissive license
    under( the terms of)? the universal permissive license( v| version)?( 1 0)?
ms-pl: microsoft public license
    under( the terms of)? the microsoft public license
cc-by-nc-nd: noncommercial noderiv
    creative commons attribution noncommercial noderiv(ative)?s?( [1-4] [05])?( international| unported)?( public)?( licen[cs]e)?
cc-by-nc-nd: non commercial no deriv
    creative commons attribution non commercial no deriv(ative)?s?( works)?( [1-4] [05])?
cc-by-nc-sa: noncommercial sharealike
    creative commons attribution noncommercial sharealike( [1-4] [05])?( international| unported)?( public)?( licen[cs]e)?
cc-by-nc-sa: non commercial share alike
    creative commons attribution non commercial share alike( [1-4] [05])?
cc-by-nc: creative commons attribution non
    creative commons attribution non ?commercial( [1-4] [05])?( international| unported)?( public)?( licen[cs]e)?
cc-by-nd: creative commons attribution no
    creative commons attribution no ?deriv(ative)?s?( [1-4] [05])?( international| unported)?( public)?( licen[cs]e)?
cc-by-sa: creative commons attribution share
    creative commons attribution share ?alike( [1-4] [05])?( international| unported)?( public)?( licen[cs]e)?
cc-by: creative commons attribution
    creative commons attribution( [1-4] [05])?( international| unported)?( public)?( licen[cs]e)?
cc0: creative commons
    creative commons (cc0|zero)( 1 0)?( universal)?( public domain dedication)?
cc0: license identifier cc0
    spdx license identifier cc0 1 0
public-domain: public domain
    (released|placed|dedicated|put) (in|into|to) the public domain
    this (work|text|document|file|software|image|book) is in the public domain
ogl-3: open government licen
    contains public sector information licensed under the open government licen[cs]e( v3 0| v ?3| version 3)?
    under( the terms of)? the open government licen[cs]e
odbl: open database licen
    under( the terms of)? the( odc)? open database licen[cs]e
cdla: community data license agreement
    under( the terms of)? the community data license agreement( permissive| sharing)?
openrail: openrail
    under( the terms of)? the( creativeml| bigscience| bigcode)? openrail( m)?( license)?
openrail: open rail
    under( the terms of)? the( creativeml| bigscience| bigcode)? open rail( m)?( license)?
llama: community license
    llama( 2| 3| 3 1| 3 2| 3 3| 4)? community license( agreement)?
bsl-1.1: business source license
    under( the terms of)? the business source license( version| v)?( 1 1)?
elastic-2: elastic license
    under( the terms of)? the elastic license( version| v)?( 2 0| 2)?
sspl-1: server side public license
    under( the terms of)? the server side public license( version| v)?( 1)?
proprietary: all rights reserved
    (copyright|c) [a-z0-9 ]{1,80} all rights reserved
    all rights reserved
proprietary: proprietary
    this (software|document|file|work) is( confidential and)? proprietary
    proprietary and confidential
"""

# Names alone, which may also stand in a text about licences.
NAMES = """
agpl-3: affero general public license
    ((the )?gnu )?affero general public license( version 3| v3)?
agpl-3: agpl
    agpl(v3| v3| 3( 0)?)
lgpl-2.1: lesser general public license
    ((the )?gnu )?lesser general public license version 2 1
lgpl: lesser general public license
    ((the )?gnu )?lesser general public license
lgpl: library general public license
    ((the )?gnu )?library general public license
lgpl-3: lgpl
    lgpl(v3| v3| 3( 0)?)
lgpl-2.1: lgpl
    lgpl(v2 1| v2 1| 2 1)
gpl-3: general public license
    ((the )?gnu )?general public license( version| v)? 3( 0)?
gpl-2: general public license
    ((the )?gnu )?general public license( version| v)? 2( 0)?
gpl: general public license
    ((the )?gnu )?general public license
gpl-3: gpl
    (gnu )?gpl(v3| v3| 3( 0)?)
gpl-2: gpl
    (gnu )?gpl(v2| v2| 2( 0)?)
gfdl: free documentation license
    (gnu )?free documentation license
apache-2: apache
    apache (software )?license( version| v)? 2( 0)?
    apache license 2 0
    apache 2( 0)? license
apache-1.1: apache
    apache (software )?license( version| v)? 1 1
apache: apache
    apache (software )?license
mpl-2: mozilla public license
    mozilla public license( version| v)? 2( 0)?
mpl: mozilla public license
    mozilla public license
epl: eclipse public license
    eclipse public license
cddl-1: common development and distribution license
    common development and distribution license( version| v)?( 1 0)?
cpl-1: common public license
    common public license( version| v)? 1 0
ibm-pl: ibm public license
    ibm public license( version| v)?( 1 0)?
qpl-1: q public license
    q public license( version| v)?( 1 0)?
bsd-3: bsd
    bsd 3 clause( license)?
    3 clause bsd( license)?
    (new|modified|revised) bsd license
bsd-2: bsd
    bsd 2 clause( license)?
    2 clause bsd( license)?
    (simplified|free) bsd license
bsd: bsd
    bsd( style)? license
mit: mit license
    (the )?(expat )?mit license
mit: expat license
    (the )?expat license
isc: isc license
    (the )?isc license
zlib: zlib
    zlib( libpng)? license
boost-1: boost software license
    boost software license
artistic: artistic license
    (the )?artistic license
ofl-1.1: open font license
    (sil )?open font license
wtfpl: wtfpl
    wtfpl
ecl-2: educational community license
    educational community license( version| v)?( 2 0)?
osl-3: open software license
    open software license( version| v)? 3( 0)?
afl-3: academic free license
    academic free license( version| v)? 3( 0)?
ncsa: university of illinois
    university of illinois( ncsa)? open source license
postgresql: postgresql licen
    postgresql licen[cs]e
openssl: openssl license
    openssl license
php-3: php license
    php license( version 3 01?)?
ruby: ruby license
    ruby license
mulan-2: mulan p
    mulan (psl|permissive software license)( v| version)?( ?2)?
cc0: cc0
    cc0( 1 0)?( universal)?
cc-by-nc-nd: cc by nc nd
    cc by nc nd( [1-4] [05])?
cc-by-nc-sa: cc by nc sa
    cc by nc sa( [1-4] [05])?
cc-by-nc: cc by nc
    cc by nc( [1-4] [05])?
cc-by-nd: cc by nd
    cc by nd( [1-4] [05])?
cc-by-sa: cc by sa
    cc by sa( [1-4] [05])?
cc-by: cc by
    cc by( [1-4] [05])?
creative-commons: creative commons
    creative commons( public)? licen[cs]e
odbl: odbl
    odbl( 1 0)?
pddl: public domain dedication and licen
    (open data commons )?public domain dedication and licen[cs]e
ogl: open government licen
    open government licen[cs]e
gemma: gemma terms
    gemma terms of use
"""
