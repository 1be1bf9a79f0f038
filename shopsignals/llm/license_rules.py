"""Signature rules for license notices, over lower-case words with one blank between them.

Punctuation is gone by then: "CC BY-SA 4.0" reads "cc by sa 4 0". Every rule names a keyword, a piece of text that each
of its matches holds, so that a text without the keyword can skip the rule and lose nothing. A blank at the end
of a keyword stands for the end of a word.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    keyword: str
    pattern: str
    label: str
    #: Of rules that match the same words the one with the smallest priority counts.
    priority: int
    confidence: float


#: Phrases that are always reported, whatever else is found around them.
BASE = [
    Rule("under the mit license", "under the mit license", "mit", 0, 0.9),
    Rule("apache license version 2", "apache license version 2", "apache-2", 0, 0.9),
    Rule("cc by nc", "cc by nc", "cc-by-nc", 0, 0.9),
]

#: Sentences from the licenses and from the headers they ask for: label, keyword, pattern.
SENTENCES = [
    ("mit", "to deal in the software without restriction", r"(?:permission is hereby granted free of charge to any person obtaining a copy .{0,90})?to deal in the software without restriction"),
    ("mit", "the above copyright notice and this permission notice", r"the above copyright notice and this permission notice (?:including the next paragraph )?shall be included in all copies"),
    ("isc", "permission to use copy modify and", r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution and use in source and binary forms", r"redistribution and use in source and binary forms(?: with or without modification)?(?: are permitted)?"),
    ("bsd", "redistributions of source code must retain", r"redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions in binary form must reproduce", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-3-clause", "be used to endorse or promote products", r"neither the names? of .{1,120} may be used to endorse or promote products"),
    ("bsd-4-clause", "all advertising materials mentioning", r"all advertising materials mentioning features or use of this software must display"),
    ("bsd", "governed by a bsd style", r"governed by a bsd style license"),
    ("apache-2", "apache org licenses license 2 0", r"(?:http|https) www apache org licenses license 2 0"),
    ("apache-2", "you may not use this file except in compliance with the license", r"you may not use this file except in compliance with the license"),
    ("apache-1.1", "this product includes software developed by the apache", r"this product includes software developed by the apache (?:software foundation|group)"),
    ("gpl", "as published by the free software foundation", r"under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl-2", "as published by the free software foundation", r"under the terms of the gnu general public license(?: version 2)? as published by the free software foundation either version 2"),
    ("gpl-2", "general public license version 2", r"under the terms of the gnu general public license version 2 as published by the free software foundation"),
    ("gpl-3", "as published by the free software foundation", r"under the terms of the gnu general public license as published by the free software foundation either version 3"),
    ("lgpl", "as published by the free software foundation", r"under the terms of the gnu (?:lesser|library) general public license as published by the free software foundation"),
    ("lgpl-2.1", "as published by the free software foundation", r"under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1"),
    ("lgpl-3", "as published by the free software foundation", r"under the terms of the gnu lesser general public license as published by the free software foundation either version 3"),
    ("agpl-3", "as published by the free software foundation", r"under the terms of the gnu affero general public license as published by the free software foundation(?: either version 3)?"),
    ("gpl", "you should have received a copy of the gnu general", r"you should have received a copy of the gnu general public license"),
    ("lgpl", "you should have received a copy of the gnu l", r"you should have received a copy of the gnu (?:lesser|library) general public license"),
    ("agpl-3", "you should have received a copy of the gnu affero", r"you should have received a copy of the gnu affero general public license"),
    ("gfdl", "free documentation license", r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("mpl-2", "subject to the terms of the mozilla public license", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-1.1", "subject to the mozilla public license version 1 1", r"the contents of this file are subject to the mozilla public license version 1 1"),
    ("epl-2", "eclipse org legal epl 2 0", r"(?:www )?eclipse org legal epl 2 0"),
    ("epl-1", "eclipse org legal epl v10", r"(?:www )?eclipse org legal epl v10"),
    ("cddl", "common development and distribution license", r"subject to the terms of the common development and distribution license"),
    ("eupl", "licensed under the eupl", r"licensed under the eupl(?: version)?(?: 1 [12])?"),
    ("artistic-1", "the artistic licen", r"under (?:the terms of )?the artistic licen[cs]e"),
    ("boost-1", "any person or organization obtaining a copy of the software and accompanying documentation", r"any person or organization obtaining a copy of the software and accompanying documentation"),
    ("boost-1", "boost org license 1 0", r"(?:www )?boost org license 1 0(?: txt)?"),
    ("zlib", "in no event will the authors be held liable", r"in no event will the authors be held liable for any damages arising from the use of this software"),
    ("zlib", "the origin of this software must not be misrepresented", r"the origin of this software must not be misrepresented"),
    ("postgresql", "without fee and without a written agreement", r"for any purpose without fee and without a written agreement is hereby granted"),
    ("openssl", "for use in the openssl toolkit", r"this product includes software developed by the openssl project for use in the openssl toolkit"),
    ("php-3", "this product includes php", r"this product includes php(?: software)? freely available from"),
    ("ofl-1.1", "this font software is licensed under", r"this font software is licensed under the sil open font license(?: version 1 1)?"),
    ("odbl", "open database license", r"made available under the open database license"),
    ("unlicense", "free and unencumbered software", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "do what the fuck you want to", r"do what the fuck you want to(?: public license)?"),
    ("beerware", "you can buy me a beer", r"you can buy me a beer in return"),
    ("cc0", "waived all copyright and related", r"waived all copyright and related or neighbou?ring rights"),
    ("cc0", "creativecommons org publicdomain zero", r"creativecommons org publicdomain zero(?: 1 0)?"),
    ("cc-by", "creativecommons org licenses by", r"creativecommons org licenses by(?: [1-4] \d)?"),
    ("cc-by-sa", "creativecommons org licenses by sa", r"creativecommons org licenses by sa(?: [1-4] \d)?"),
    ("cc-by-nd", "creativecommons org licenses by nd", r"creativecommons org licenses by nd(?: [1-4] \d)?"),
    ("cc-by-nc", "creativecommons org licenses by nc", r"creativecommons org licenses by nc(?: [1-4] \d)?"),
    ("cc-by-nc-sa", "creativecommons org licenses by nc sa", r"creativecommons org licenses by nc sa(?: [1-4] \d)?"),
    ("cc-by-nc-nd", "creativecommons org licenses by nc nd", r"creativecommons org licenses by nc nd(?: [1-4] \d)?"),
    ("public-domain", "public domain", r"(?:released|placed|dedicated|donated) (?:in|into|to) the public domain"),
    ("public-domain", "public domain", r"(?:is|are) in the public domain"),
    ("proprietary", "unauthorized copying of this file", r"unauthorized copying of this file via any medium is strictly prohibited"),
    ("proprietary", "may be reproduced", r"no part of this (?:publication|book|work|document) may be reproduced"),
    ("proprietary", "proprietary and confidential", r"proprietary and confidential"),
    ("rights-reserved", "all rights reserved", r"all rights reserved"),
]

#: Identifiers that stand for a license wherever they occur: label, keyword, pattern.
IDENTIFIERS = [
    ("apache-2", "apache 2 0", r"apache 2 0"),
    ("gpl-2", "gpl", r"gpl(?: version)? v?2(?: 0)?(?: only| or later)?"),
    ("gpl-3", "gpl", r"gpl(?: version)? v?3(?: 0)?(?: only| or later)?"),
    ("gpl-2", "gplv2", r"gplv2"),
    ("gpl-3", "gplv3", r"gplv3"),
    ("lgpl-2.1", "lgpl", r"lgpl(?: version)? v?2 1(?: only| or later)?"),
    ("lgpl-3", "lgpl", r"lgpl(?: version)? v?3(?: 0)?(?: only| or later)?"),
    ("lgpl-3", "lgplv3", r"lgplv3"),
    ("agpl-3", "agpl", r"agpl(?: version)? v?3(?: 0)?(?: only| or later)?"),
    ("agpl-3", "agplv3", r"agplv3"),
    ("mpl-2", "mpl 2 0", r"mpl 2 0"),
    ("bsd-2-clause", "bsd 2 clause", r"bsd 2 clause"),
    ("bsd-3-clause", "bsd 3 clause", r"bsd 3 clause"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", "cc by", r"cc by(?: [1-4] \d)"),
    ("cc-by-sa", "cc by sa", r"cc by sa(?: [1-4] \d)?"),
    ("cc-by-nd", "cc by nd", r"cc by nd(?: [1-4] \d)?"),
    ("cc-by-nc", "cc by nc", r"cc by nc(?: [1-4] \d)?"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa(?: [1-4] \d)?"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd(?: [1-4] \d)?"),
]

#: Names that say nothing of a license until a notice stands around them: label, keyword, pattern.
NAMES = [
    ("mit", " mit ", r"mit(?: x11)?"),
    ("mit", " expat ", r"expat"),
    ("mit-0", "mit no attribution", r"mit no attribution"),
    ("apache-2", "apache", r"apache(?: software)?(?: licen[cs]e)?(?: version)? (?:v )?v?2(?: 0)?"),
    ("apache-1.1", "apache", r"apache(?: software)?(?: licen[cs]e)?(?: version)? 1 1"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("gpl", "general public", r"(?:gnu )?general public"),
    ("gpl-2", "general public", r"(?:gnu )?general public licen[cs]e(?: version)? v?2(?: 0)?"),
    ("gpl-3", "general public", r"(?:gnu )?general public licen[cs]e(?: version)? v?3(?: 0)?"),
    ("gpl-2", "gpl", r"(?:gnu )?gpl(?: version)? ?v?2(?: 0)?"),
    ("gpl-3", "gpl", r"(?:gnu )?gpl(?: version)? ?v?3(?: 0)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl(?: version)? ?v?2 1"),
    ("lgpl-3", "lgpl", r"(?:gnu )?lgpl(?: version)? ?v?3(?: 0)?"),
    ("lgpl", "general public", r"(?:gnu )?(?:lesser|library) general public"),
    ("lgpl-2.1", "general public", r"(?:gnu )?lesser general public licen[cs]e(?: version)? v?2 1"),
    ("lgpl-3", "general public", r"(?:gnu )?lesser general public licen[cs]e(?: version)? v?3(?: 0)?"),
    ("agpl-3", "agpl", r"(?:gnu )?agpl(?: version)?(?: ?v?3)?(?: 0)?"),
    ("agpl-3", "affero", r"(?:gnu )?affero general public(?: licen[cs]e(?: version)? v?3(?: 0)?)?"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation"),
    ("bsd", " bsd ", r"bsd(?: style)?"),
    ("bsd-2-clause", " bsd ", r"(?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd)"),
    ("bsd-3-clause", " bsd ", r"(?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd)"),
    ("bsd-4-clause", " bsd ", r"(?:bsd 4 clause|4 clause bsd|four clause bsd|original bsd)"),
    ("bsd-2-clause", "freebsd", r"freebsd"),
    ("0bsd", "0bsd", r"0bsd"),
    ("0bsd", "zero clause bsd", r"zero clause bsd"),
    ("isc", " isc ", r"isc"),
    ("mpl-1.1", "mozilla public", r"mozilla public licen[cs]e(?: version)? 1 1"),
    ("mpl-2", "mozilla public", r"mozilla public licen[cs]e(?: version)? ?v?(?: )?2(?: 0)?"),
    ("mpl-2", " mpl", r"mpl(?: version)? ?v?2(?: 0)?"),
    ("epl-1", "eclipse public", r"eclipse public licen[cs]e(?: version)? ?v?(?: )?1 0"),
    ("epl-2", "eclipse public", r"eclipse public licen[cs]e(?: version)? ?v?(?: )?2 0"),
    ("cddl", "common development and distribution", r"common development and distribution"),
    ("cddl", " cddl ", r"cddl"),
    ("cpl-1", "common public", r"common public"),
    ("eupl", "european union public", r"european union public"),
    ("eupl", " eupl ", r"eupl"),
    ("artistic-1", "artistic", r"(?:perl artistic|artistic licen[cs]e(?: version)? 1(?: 0)?)"),
    ("artistic-2", "artistic", r"artistic licen[cs]e(?: version)? 2(?: 0)?"),
    ("boost-1", " boost ", r"boost(?: software)?"),
    ("zlib", " zlib ", r"zlib(?: libpng)?"),
    ("postgresql", "postgresql", r"postgresql"),
    ("python-2", "python software foundation", r"python software foundation"),
    ("openssl", "openssl", r"openssl"),
    ("ofl-1.1", "open font", r"(?:sil )?open font"),
    ("odbl", "open database", r"open database"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("ms-pl", "microsoft public", r"microsoft public"),
    ("sspl", "server side public", r"server side public"),
    ("sspl", " sspl ", r"sspl"),
    ("busl", "business source", r"business source"),
    ("cc0", "creative commons", r"creative commons(?: zero| cc0)(?: 1 0)?(?: universal)?"),
    ("cc-by", "creative commons attribution", r"creative commons attribution(?! (?:non?|share) ?\w)(?: [1-4] \d)?(?: international| unported)?"),
    ("cc-by-sa", "creative commons attribution", r"creative commons attribution share ?alike(?: [1-4] \d)?(?: international| unported)?"),
    ("cc-by-nd", "creative commons attribution", r"creative commons attribution no ?deriv\w*(?: [1-4] \d)?(?: international| unported)?"),
    ("cc-by-nc", "creative commons attribution", r"creative commons attribution non ?commercial(?: [1-4] \d)?(?: international| unported)?"),
    ("cc-by-nc-sa", "creative commons attribution", r"creative commons attribution non ?commercial share ?alike(?: [1-4] \d)?(?: international| unported)?"),
    ("cc-by-nc-nd", "creative commons attribution", r"creative commons attribution non ?commercial no ?deriv\w*(?: [1-4] \d)?(?: international| unported)?"),
    ("cc-by", " cc by ", r"cc by(?! (?:nc|nd|sa) )"),
]

#: What stands around a name in a notice: priority, confidence, pattern.
NOTICES = [
    (1, 1.0, r"spdx license identifier {}"),
    (2, 0.95, r"(?:under|subject to|by) the (?:terms|conditions|terms and conditions) of (?:the |an? )?{}(?: licen[cs]e)?"),
    (2, 0.95, r"(?:licen[cs]ed|released|distributed|published|available|provided|covered|shared|offered) under (?:the |an? )?{}(?: licen[cs]e)?"),
    (4, 0.8, r"licen[cs]e (?:is )?(?:the )?{}"),
    (5, 0.7, r"{} licen[cs]ed?"),
]


def rules() -> list[Rule]:
    """All rules but the base phrases."""
    return [
        *[Rule(key, pattern, label, 1, 1.0) for label, key, pattern in SENTENCES],
        *[Rule(key, pattern, label, 3, 0.9) for label, key, pattern in IDENTIFIERS],
        # A license's full name with its version needs no notice.
        *[Rule(key, name, label, 3, 0.85) for label, key, name in NAMES if "public licen[cs]e" in name],
        *[Rule(key, around.format(f"(?:{name})"), label, priority, confidence) for priority, confidence, around in NOTICES for label, key, name in NAMES],
    ]
