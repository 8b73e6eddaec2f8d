"""Signature rules for licence texts, notices and tags.

Rules match the words of a text in lower case with single spaces between them, so
``GPL-3.0-only`` reads ``gpl 3 0 only``. An earlier rule has priority over a later one.
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Rule(NamedTuple):
    """``pattern`` is only tried on texts with the words ``keyword``, whose last may go on where * stands; ``certainty`` is at most 1."""

    certainty: float
    label: str
    keyword: str
    pattern: str


#: Names that count wherever they stand, with the label of the family.
FAMILIES = [
    Rule(0.7, "mit", "mit license", "mit license"),
    Rule(0.7, "apache", "apache license", "apache license"),
    Rule(0.7, "gpl", "general public license", "general public license"),
]

# certainty | label | keyword | pattern; %2 stands for version 2 or 2.0, %2.1 for version 2.1
_RULES = r"""
1.00 | mit | free of charge | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
1.00 | x11 | free of charge | permission is hereby granted free of charge .{1,300}? except as contained in this notice the name of the x consortium
1.00 | mit-0 | free of charge | permission is hereby granted free of charge .{1,300}? to permit persons to whom the software is furnished to do so the software is provided
1.00 | isc | permission to use | permission to use copy modify and ?o?r? distribute this software for any purpose with or without fee is hereby granted provided
1.00 | 0bsd | permission to use | permission to use copy modify and ?o?r? distribute this software for any purpose with or without fee is hereby granted the software
1.00 | bsd-4-clause | redistribut* | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
1.00 | bsd-3-clause | redistribut* | neither the names? of .{1,120}? may be used to endorse or promote products derived from this software
1.00 | bsd-2-clause | redistribut* | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
1.00 | apache-2.0 | apache | licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
1.00 | apache-2.0 | apache | apache license version 2 0 january 2004
1.00 | apache-1.1 | apache | the end user documentation included with the redistribution if any must include the following acknowledge?ment .{0,40}? apache software foundation
1.00 | zlib | express or implied | this software is provided as is without any express or implied warranty in no event will the authors be held liable
1.00 | bsl-1.0 | boost | boost software license version 1 0 august 17th 2003
1.00 | unlicense | public domain | this is free and unencumbered software released into the public domain
1.00 | wtfpl | licen* | do what the fuck you want to public license
1.00 | gpl-3.0 | gnu | gnu general public license version 3 29 june 2007
1.00 | gpl-2.0 | gnu | gnu general public license version 2 june 1991
1.00 | lgpl-3.0 | gnu | gnu lesser general public license version 3 29 june 2007
1.00 | lgpl-2.1 | gnu | gnu lesser general public license version 2 1 february 1999
1.00 | lgpl-2.0 | gnu | gnu library general public license version 2 june 1991
1.00 | agpl-3.0 | gnu | gnu affero general public license version 3 19 november 2007
1.00 | mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
1.00 | mpl-1.1 | mozilla | the contents of this file are subject to the mozilla public license version 1 1
1.00 | epl-2.0 | eclipse | this program and the accompanying materials are made available under the terms of the eclipse public license 2 0
1.00 | epl-1.0 | eclipse | this program and the accompanying materials are made available under the terms of the eclipse public license v1 0
1.00 | cc0-1.0 | waived | waived all copyright and related or neighbou?ring rights
0.98 | agpl-3.0-or-later | spdx | spdx license identifier agpl 3 0 (?:or later|plus)
0.98 | agpl-3.0 | spdx | spdx license identifier agpl 3 0(?: only)?
0.98 | lgpl-3.0-or-later | spdx | spdx license identifier lgpl 3 0 or later
0.98 | lgpl-3.0 | spdx | spdx license identifier lgpl 3 0(?: only)?
0.98 | lgpl-2.1-or-later | spdx | spdx license identifier lgpl 2 1 or later
0.98 | lgpl-2.1 | spdx | spdx license identifier lgpl 2 1(?: only)?
0.98 | gpl-3.0-or-later | spdx | spdx license identifier gpl 3 0 or later
0.98 | gpl-3.0 | spdx | spdx license identifier gpl 3 0(?: only)?
0.98 | gpl-2.0-or-later | spdx | spdx license identifier gpl 2 0 or later
0.98 | gpl-2.0 | spdx | spdx license identifier gpl 2 0(?: only)?
0.98 | apache-2.0 | spdx | spdx license identifier apache 2 0
0.98 | mit | spdx | spdx license identifier mit
0.98 | bsd-3-clause | spdx | spdx license identifier bsd 3 clause
0.98 | bsd-2-clause | spdx | spdx license identifier bsd 2 clause
0.98 | isc | spdx | spdx license identifier isc
0.98 | mpl-2.0 | spdx | spdx license identifier mpl 2 0
0.98 | epl-2.0 | spdx | spdx license identifier epl 2 0
0.98 | cc0-1.0 | spdx | spdx license identifier cc0 1 0
0.98 | cc-by-4.0 | spdx | spdx license identifier cc by 4 0
0.98 | cc-by-sa-4.0 | spdx | spdx license identifier cc by sa 4 0
0.98 | unlicense | spdx | spdx license identifier unlicense
0.98 | bsl-1.0 | spdx | spdx license identifier bsl 1 0
0.98 | zlib | spdx | spdx license identifier zlib
0.98 | other-spdx | spdx | spdx license identifier(?: [^ ]+){1,4}
0.95 | agpl-3.0-or-later | affero | affero general public license as published by the free software foundation (?:either )?version 3 .{0,60}? any later version
0.95 | lgpl-3.0-or-later | lesser | lesser general public license as published by the free software foundation (?:either )?version 3 .{0,60}? any later version
0.95 | lgpl-2.1-or-later | lesser | lesser general public license as published by the free software foundation (?:either )?version 2 1 .{0,60}? any later version
0.95 | gpl-3.0-or-later | general public license | general public license as published by the free software foundation (?:either )?version 3 .{0,60}? any later version
0.95 | gpl-2.0-or-later | general public license | general public license as published by the free software foundation (?:either )?version 2 .{0,60}? any later version
0.95 | agpl-3.0-or-later | affero | (?:gnu )?affero general public license%3 or (?:any )?later(?: version)?
0.95 | gpl-3.0-or-later | general public license | (?:gnu )?general public license%3 or (?:any )?later(?: version)?
0.95 | gpl-2.0-or-later | general public license | (?:gnu )?general public license%2 or (?:any )?later(?: version)?
0.95 | lgpl-3.0-or-later | lesser | (?:gnu )?lesser general public license%3 or (?:any )?later(?: version)?
0.95 | lgpl-2.1-or-later | lesser | (?:gnu )?lesser general public license%2.1 or (?:any )?later(?: version)?
0.95 | agpl-3.0 | affero | (?:gnu )?affero general public license%3
0.95 | agpl-1.0 | affero | affero general public license%1
0.95 | lgpl-3.0 | lesser | (?:gnu )?lesser general public license%3
0.95 | lgpl-2.1 | lesser | (?:gnu )?lesser general public license%2.1
0.95 | lgpl-2.0 | library general | (?:gnu )?library general public license%2
0.95 | gpl-3.0 | general public license | (?:gnu )?general public license%3
0.95 | gpl-2.0 | general public license | (?:gnu )?general public license%2
0.95 | gpl-1.0 | general public license | (?:gnu )?general public license%1
0.90 | agpl-3.0 | agpl* | (?:gnu )?agpl ?v?3(?: 0)?
0.90 | lgpl-3.0 | lgpl* | (?:gnu )?lgpl ?v?3(?: 0)?
0.90 | lgpl-2.1 | lgpl* | (?:gnu )?lgpl ?v?2 1
0.90 | gpl-3.0 | gpl* | (?:gnu )?gpl ?v?3(?: 0)?
0.90 | gpl-2.0 | gpl* | (?:gnu )?gpl ?v?2(?: 0)?
0.90 | gfdl-1.3 | free documentation licen* | (?:gnu )?free documentation license%1.3
0.90 | gfdl-1.2 | free documentation licen* | (?:gnu )?free documentation license%1.2
0.80 | gfdl | free documentation licen* | (?:gnu )?free documentation license
0.95 | apache-2.0 | apache | apache (?:software |public )?license%2
0.95 | apache-1.1 | apache | apache (?:software )?license%1.1
0.95 | apache-1.0 | apache | apache (?:software )?license%1
0.90 | apache-2.0 | apache | (?:licensed|released|distributed|available) under (?:the )?apache%2
0.90 | apache-2.0 | apache | apache 2(?: 0)? licensed?
0.80 | apache | apache | apache (?:software |public )?license
0.95 | mpl-2.0 | mozilla | mozilla public license%2
0.95 | mpl-1.1 | mozilla | mozilla public license%1.1
0.95 | mpl-1.0 | mozilla | mozilla public license%1
0.80 | mpl | mozilla | mozilla public license
0.95 | npl-1.1 | netscape | netscape public license%1.1
0.80 | npl | netscape | netscape public license
0.95 | epl-2.0 | eclipse | eclipse public license%2
0.95 | epl-1.0 | eclipse | eclipse public license%1
0.90 | edl-1.0 | eclipse | eclipse distribution license(?:%1)?
0.80 | epl | eclipse | eclipse public license
0.95 | cddl-1.1 | common development and distribution licen* | common development and distribution license%1.1
0.95 | cddl-1.0 | common development and distribution licen* | common development and distribution license%1
0.80 | cddl | common development and distribution licen* | common development and distribution license
0.95 | cpl-1.0 | common public licen* | common public license(?:%1)?
0.90 | cpal-1.0 | common public attribution licen* | common public attribution license(?:%1)?
0.95 | eupl-1.2 | european union | european union public licen[cs]e%1.2
0.95 | eupl-1.1 | european union | european union public licen[cs]e%1.1
0.80 | eupl | european union | european union public licen[cs]e
0.95 | osl-3.0 | open software licen* | open software license%3
0.95 | osl-2.1 | open software licen* | open software license%2.1
0.95 | afl-3.0 | academic free licen* | academic free license%3
0.95 | afl-2.1 | academic free licen* | academic free license%2.1
0.95 | artistic-2.0 | artistic licen* | artistic license%2
0.95 | artistic-1.0 | artistic licen* | artistic license%1
0.80 | artistic licen | artistic | artistic license
0.95 | bsl-1.0 | boost | boost software license(?:%1)?
0.90 | busl-1.1 | business source licen* | business source license(?:%1.1)?
0.90 | sspl-1.0 | server side | server side public license(?:%1)?
0.90 | elastic-2.0 | elastic licen* | elastic license%2
0.90 | ms-pl | microsoft | microsoft public license
0.90 | ms-rl | microsoft | microsoft reciprocal license
0.90 | psf-2.0 | python software | python software foundation license(?:%2)?
0.90 | python-2.0 | python licen* | python license%2
0.90 | php-3.01 | php licen* | php license%3.01
0.80 | php | php licen* | php license
0.90 | ruby | ruby | ruby (?:s )?licen[cs]e
0.90 | openssl licen | openssl | openssl licen[cs]e
0.90 | ofl-1.1 | open font licen* | (?:sil )?open font license(?:%1.1)?
0.90 | ncsa | ncsa | (?:university of illinois )?ncsa open source license
0.90 | postgresql licen | postgresql | postgresql licen[cs]e
0.90 | vim licen | vim | vim licen[cs]e
0.90 | w3c | w3c | w3c software (?:notice and )?license
0.90 | ftl | freetype | freetype (?:project )?licen[cs]e
0.90 | ijg | jpeg | independent jpeg group s? ?license
0.90 | curl licen | curl | curl licen[cs]e
0.90 | cecill-2.1 | cecill | cecill(?: free software licen[cs]e(?: agreement)?)?%2.1
0.80 | cecill | cecill | cecill(?: free software)? licen[cs]e
0.90 | mulanpsl-2.0 | mulan | mulan permissive software license%2
0.90 | odbl-1.0 | open database | open (?:data commons )?(?:open )?database license(?:%1)?
0.90 | odc-by-1.0 | open data commons | open data commons attribution license(?:%1)?
0.90 | pddl-1.0 | public domain dedication | public domain dedication and license(?:%1)?
0.90 | openrail | openrail* | (?:creativeml |bigscience |bigcode )?openrail m?(?: license)?
0.90 | ogl-uk-3.0 | open government licen* | open government licen[cs]e%3
0.80 | ogl-uk | open government licen* | open government licen[cs]e
0.90 | bsd-4-clause | bsd | (?:bsd 4 clause|4 clause bsd|four clause bsd|original bsd)(?: licen[cs]e)?
0.90 | bsd-3-clause | bsd | (?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd)(?: licen[cs]e)?
0.90 | bsd-2-clause | bsd | (?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd)(?: licen[cs]e)?
0.90 | bsd-2-clause | freebsd | freebsd licen[cs]e
0.90 | 0bsd | bsd | (?:zero clause bsd|bsd zero clause)(?: licen[cs]e)?
0.90 | 0bsd | 0bsd | 0bsd(?: licen[cs]e)?
0.80 | bsd | bsd | bsd(?: style)? licen[cs]ed?
0.90 | mit-0 | mit | (?:mit no attribution|mit 0)(?: licen[cs]e)?
0.90 | mit | mit | (?:licensed|released|distributed|available|published) under (?:the )?(?:terms of the )?mit(?: licen[cs]e)?
0.85 | mit | mit | (?:the )?mit(?: x11)? licen[cs]ed?
0.85 | x11 licen | x11 | x11 licen[cs]e
0.85 | isc licen | isc | isc licen[cs]ed?
0.85 | zlib | zlib | zlib(?: libpng)? licen[cs]e
0.85 | wtfpl | wtfpl | wtfpl(?: licen[cs]e)?
0.85 | unlicense | unlicense | the unlicense
0.95 | cc-by-nc-nd-4.0 | cc by | cc by nc nd 4(?: 0)?(?: international)?
0.95 | cc-by-nc-sa-4.0 | cc by | cc by nc sa 4(?: 0)?(?: international)?
0.95 | cc-by-nc-4.0 | cc by | cc by nc 4(?: 0)?(?: international)?
0.95 | cc-by-nd-4.0 | cc by | cc by nd 4(?: 0)?(?: international)?
0.95 | cc-by-sa-4.0 | cc by | cc by sa 4(?: 0)?(?: international)?
0.95 | cc-by-4.0 | cc by | cc by 4(?: 0)?(?: international)?
0.95 | cc-by-nc-sa-3.0 | cc by | cc by nc sa 3(?: 0)?(?: unported)?
0.95 | cc-by-nc-3.0 | cc by | cc by nc 3(?: 0)?(?: unported)?
0.95 | cc-by-sa-3.0 | cc by | cc by sa 3(?: 0)?(?: unported)?
0.95 | cc-by-3.0 | cc by | cc by 3(?: 0)?(?: unported)?
0.85 | cc-by-nc | cc by | cc by nc(?: (?:sa|nd))?
0.85 | cc-by | cc by | cc by(?: (?:sa|nd))?
0.95 | cc-by-nc-nd-4.0 | creative commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s 4 0(?: international)?(?: licen[cs]e)?
0.95 | cc-by-nc-sa-4.0 | creative commons | creative commons attribution non ?commercial share ?alike 4 0(?: international)?(?: licen[cs]e)?
0.95 | cc-by-nc-4.0 | creative commons | creative commons attribution non ?commercial 4 0(?: international)?(?: licen[cs]e)?
0.95 | cc-by-sa-4.0 | creative commons | creative commons attribution share ?alike 4 0(?: international)?(?: licen[cs]e)?
0.95 | cc-by-4.0 | creative commons | creative commons attribution 4 0(?: international)?(?: licen[cs]e)?
0.95 | cc-by-sa-3.0 | creative commons | creative commons attribution share ?alike 3 0(?: unported)?(?: licen[cs]e)?
0.90 | cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?
0.80 | creative-commons | creative commons | creative commons(?: [^ ]+){0,4} licen[cs]e
0.80 | agpl | affero | (?:gnu )?affero general public license
0.80 | lgpl | lesser | (?:gnu )?lesser general public license
0.80 | lgpl | lgpl* | (?:gnu )?lgpl
0.75 | gpl | gpl* | gnu gpl|gpl licen[cs]ed?
0.75 | gpl | general public license | (?:gnu )?general public license
0.70 | public-domain | public domain | (?:released|placed|dedicated|is) (?:in ?to|to|in) the public domain
0.70 | proprietary | proprietary | (?:proprietary and confidential|(?:under )?(?:a )?proprietary licen[cs]e)
0.60 | all-rights-reserved | all rights reserved | all rights reserved
0.50 | copyleft | copyleft | copyleft(?: licen[cs]e)?
0.40 | unknown-license | licen* | (?:licensed|released|distributed) under (?:the )?(?:terms of )?(?:[^ ]+ ){1,5}?licen[cs]e
"""


def _version(found: re.Match) -> str:
    major, minor = found.groups()
    return f"(?: version| v)? v?{major} {minor}" if minor else f"(?: version| v)? v?{major}(?: 0)?"


def signature_rules() -> list[Rule]:
    """All rules in order of priority."""
    lines = (line.split(" | ", 3) for line in _RULES.strip().splitlines())
    return [Rule(float(sure), label, keyword, re.sub(r"%(\d)(?:\.(\d+))?", _version, pattern)) for sure, label, keyword, pattern in lines]
