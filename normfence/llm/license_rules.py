"""Signature rules of software and content licenses, in order of priority.

All patterns are matched against lower-case words joined by single spaces, so punctuation, line breaks
and hyphens do not matter: "Apache-2.0" reads ``apache 2 0``. The first word of a pattern is its
keyword and must be a plain word.
"""

from __future__ import annotations

from typing import NamedTuple

# Sentences that only the license's own text or notice contains.
NOTICES = r"""
mit: permission is hereby granted free of charge to any person obtaining a copy of this (software|font software)
mit: permission to use copy modify and or sell copies of the software
isc: permission to use copy modify and (or )?distribute this software for any purpose with or without fee
0bsd: permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted the software is provided
ntp: permission to use copy modify and distribute this software and its documentation for any purpose
bsd-2-clause: redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause: neither the name of (the )?([^ ]+ ){1,8}nor the names of its contributors may be used
bsd-4-clause: advertising materials mentioning features or use of this software must display
apache-2.0: licensed under the apache license version 2( 0)? the license you may not use this file except in compliance
apache-2.0: apache license version 2( 0)? january 2004
gpl: redistribute it and or modify it under the terms of the gnu general public license
lgpl: redistribute it and or modify it under the terms of the gnu (lesser|library) general public license
agpl: redistribute it and or modify it under the terms of the gnu affero general public license
gpl: gnu general public license for more details
lgpl: gnu (lesser|library) general public license for more details
agpl: gnu affero general public license for more details
mpl-2.0: subject to the terms of the mozilla public license v(ersion)? ?2 0
mpl-1.1: subject to the mozilla public license version 1 1
epl: accompanying materials are made available under the terms of the eclipse public license
cddl: subject to the terms of the common development and distribution license
boost-1.0: distributed under the boost software license version 1 0
zlib: altered source versions must be plainly marked as such and must not be misrepresented
unlicense: unencumbered software released into the public domain
wtfpl: everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed as long as the name is changed
cc0: dedicated to the public domain by waiving all of (his|her|their) (or her )?rights
cc-by: creative commons attribution( \d( \d)?)? (international|unported|generic) license
cc-by-sa: creative commons attribution share ?alike( \d( \d)?)? (international|unported|generic) license
cc-by-nc: creative commons attribution non ?commercial( \d( \d)?)? (international|unported|generic) license
ofl-1.1: licensed under the sil open font license version 1 1
python-2.0: psf is making python available to licensee on an as is basis
openssl: redistributions of any form whatsoever must retain the following acknowledgment
json: the software shall be used for good not evil
postgresql: permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement
"""

# A license's label, its versions, and the names it goes by.
NAMES = r"""
gpl | 1.0 2.0 3.0 | gnu general public licen[cs]e, gnu gpl, gpl, gplv
lgpl | 2.0 2.1 3.0 | gnu lesser general public licen[cs]e, gnu library general public licen[cs]e, gnu lgpl, lgpl, lgplv
agpl | 1.0 3.0 | gnu affero general public licen[cs]e, affero general public licen[cs]e, gnu agpl, agpl, agplv
gfdl | 1.1 1.2 1.3 | gnu free documentation licen[cs]e, gfdl, gnu fdl
apache | 1.0 1.1 2.0 | apache licen[cs]e, apache software licen[cs]e, apache
mpl | 1.0 1.1 2.0 | mozilla public licen[cs]e, mpl
npl | 1.0 1.1 | netscape public licen[cs]e
epl | 1.0 2.0 | eclipse public licen[cs]e, epl
edl | 1.0 | eclipse distribution licen[cs]e
cddl | 1.0 1.1 | common development and distribution licen[cs]e, cddl
cpl | 1.0 | common public licen[cs]e
cpal | 1.0 | common public attribution licen[cs]e, cpal
eupl | 1.0 1.1 1.2 | european union public licen[cs]e, eupl
osl | 1.0 2.0 2.1 3.0 | open software licen[cs]e
afl | 1.1 1.2 2.0 2.1 3.0 | academic free licen[cs]e
artistic | 1.0 2.0 | artistic licen[cs]e, perl artistic licen[cs]e
boost | 1.0 | boost software licen[cs]e, bsl
ofl | 1.0 1.1 | sil open font licen[cs]e, ofl
odbl | 1.0 | open database licen[cs]e, odbl
odc-by | 1.0 | open data commons attribution licen[cs]e
pddl | 1.0 | public domain dedication and licen[cs]e, pddl
php | 3.0 3.01 | php licen[cs]e
python | 2.0 | python software foundation licen[cs]e, psf licen[cs]e, python licen[cs]e
ruby | | ruby licen[cs]e
zpl | 1.1 2.0 2.1 | zope public licen[cs]e, zpl
lppl | 1.0 1.1 1.2 1.3 | latex project public licen[cs]e, lppl
ms-pl | | microsoft public licen[cs]e, ms pl
ms-rl | | microsoft reciprocal licen[cs]e, ms rl
apsl | 1.0 1.1 1.2 2.0 | apple public source licen[cs]e, apsl
qpl | 1.0 | q public licen[cs]e
ipl | 1.0 | ibm public licen[cs]e
upl | 1.0 | universal permissive licen[cs]e
ncsa | | university of illinois ncsa open source licen[cs]e, ncsa open source licen[cs]e
w3c | | w3c software notice and licen[cs]e, w3c licen[cs]e
cecill | 1.0 1.1 2.0 2.1 | cecill
mulan | 1.0 2.0 | mulan permissive software licen[cs]e, mulan psl
sspl | 1.0 | server side public licen[cs]e, sspl
busl | 1.1 | business source licen[cs]e, busl
elastic | 2.0 | elastic licen[cs]e
openrail | | openrail
mit | | mit licen[cs]e, expat licen[cs]e, x11 licen[cs]e
mit-0 | | mit no attribution, mit 0
isc | | isc licen[cs]e
bsd | | bsd licen[cs]e, bsd style licen[cs]e, berkeley software distribution licen[cs]e
bsd-2-clause | | bsd 2 clause, simplified bsd licen[cs]e, freebsd licen[cs]e
bsd-3-clause | | bsd 3 clause, modified bsd licen[cs]e, revised bsd licen[cs]e
bsd-4-clause | | bsd 4 clause, original bsd licen[cs]e
0bsd | | 0bsd, zero clause bsd
zlib | | zlib licen[cs]e, zlib libpng licen[cs]e
unlicense | | unlicense
wtfpl | 1.0 2.0 | wtfpl, do what the fuck you want to public licen[cs]e
beerware | | beerware licen[cs]e, beer ware licen[cs]e
cc0 | 1.0 | cc0, creative commons zero
cc-by | 1.0 2.0 2.5 3.0 4.0 | creative commons attribution, cc by
cc-by-sa | 1.0 2.0 2.5 3.0 4.0 | creative commons attribution share ?alike, cc by sa
cc-by-nd | 1.0 2.0 2.5 3.0 4.0 | creative commons attribution no ?deriv(ative)?s, cc by nd
cc-by-nc | 1.0 2.0 2.5 3.0 4.0 | creative commons attribution non ?commercial, cc by nc
cc-by-nc-sa | 1.0 2.0 2.5 3.0 4.0 | creative commons attribution non ?commercial share ?alike, cc by nc sa
cc-by-nc-nd | 1.0 2.0 2.5 3.0 4.0 | creative commons attribution non ?commercial no ?deriv(ative)?s, cc by nc nd
"""

# Statements that a license applies without naming one, and reserved rights.
STATEMENTS = r"""
unnamed-license: licensed under (the|a) ([^ ]+ ){0,6}licen[cs]e
unnamed-license: released under (the|a) ([^ ]+ ){0,6}licen[cs]e
unnamed-license: distributed under (the|a) ([^ ]+ ){0,6}licen[cs]e
proprietary: proprietary and confidential
proprietary: unauthorized copying of this file
proprietary: confidential and proprietary
"""


class Rule(NamedTuple):
    """``rank`` 1 is the highest priority; ``confidence`` is between 0 and 1."""

    keyword: str
    pattern: str
    label: str
    rank: int
    confidence: float


def _listed(text: str, rank: int, confidence: float) -> list[Rule]:
    pairs = [line.split(": ", 1) for line in text.strip().splitlines()]
    return [Rule(pattern.split(" ")[0], pattern, label, rank, confidence) for label, pattern in pairs]


def _version(number: str) -> str:
    major, minor = number.split(".")
    return f"{major}( {minor})?" if minor == "0" else f"{major} {minor}"


def license_rules() -> list[Rule]:
    """Notices first, then names with a version, names alone, and statements without a name."""
    versioned, plain = [], []
    for line in NAMES.strip().splitlines():
        label, versions, names = (part.strip() for part in line.split("|"))
        for name in names.split(", "):
            if name.endswith("plv"):  # written in one word with the version, as in gplv3
                versioned += [Rule(f"{name}{v[0]}", f"{name}{_version(v)}", f"{label}-{v}", 2, 0.9) for v in versions.split()]
                continue
            keyword = name.split(" ")[0]
            between = r"( licen[cs]e)?( version| v)? v?"
            versioned += [Rule(keyword, f"{name}{between}{_version(v)}", f"{label}-{v}", 2, 0.9) for v in versions.split()]
            if name != "apache":  # alone, the name of much else
                plain.append(Rule(keyword, name, label, 3, 0.7))
    return _listed(NOTICES, 1, 1.0) + versioned + plain + _listed(STATEMENTS, 4, 0.4)
