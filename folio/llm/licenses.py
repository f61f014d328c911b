"""Licences stated in texts, recognised from their sentences.

Every sentence is normalised and looked up among known licence sentences; the row
of identifiers found is then matched against rules, each an ordered row of
identifiers.  So a licence is told from its relatives by which sentences follow
each other.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known sentences, from the public texts of the licences and their usual notices,
#: each without what a sentence end cuts off.
SENTENCES = {
    "apache_notice": "Licensed under the Apache License, Version 2.0",
    "apache_header": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache_comply": "you may not use this file except in compliance with the License",
    "apache_title": "Apache License",
    "apache_date": "Version 2.0, January 2004",
    "mit_notice": "Released under the MIT License",
    "mit_licensed": "Licensed under the MIT License",
    "mit_title": "The MIT License (MIT)",
    "mit_grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
    "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit_keep": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "isc_grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies",
    "bsd_conditions": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd_source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd_binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution",
    "bsd_names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission",
    "bsd_as_is": 'This software is provided by the copyright holders and contributors "as is" and any express or implied warranties, including, '
    "but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed",
    "gpl3_notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl_grant": "you can redistribute it and/or modify it under the terms of the GNU General Public License "
    "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "mpl_notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v",
    "mpl_title": "Mozilla Public License Version 2.0",
    "boost_title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "zlib_grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
    "and to alter it and redistribute it freely, subject to the following restrictions",
    "cc_by": "Licensed under CC BY 4.0",
    "cc_by_sa": "Licensed under CC BY-SA 4.0",
    "cc_by_nc": "Licensed under CC BY-NC 4.0",
    "cc_by_nc_work": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "cc_by_work": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "gpl_free": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "lgpl_free": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "agpl_free": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "lgpl21_grant": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
    "as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version",
    "lgpl3_grant": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
    "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "agpl3_grant": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
    "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "v2_later": "either version 2 of the License, or (at your option) any later version",
    "v21_later": "either version 2.1 of the License, or (at your option) any later version",
    "v3_later": "either version 3 of the License, or (at your option) any later version",
    "v2_only": "version 2 of the License",
    "v21_only": "version 2.1 of the License",
    "v3_only": "version 3 of the License",
    "gpl_title": "GNU General Public License",
    "lgpl_title": "GNU Lesser General Public License",
    "agpl_title": "GNU Affero General Public License",
    "v2_date": "Version 2, June 1991",
    "v21_date": "Version 2.1, February 1999",
    "v3_date": "Version 3, 29 June 2007",
    "agpl_date": "Version 3, 19 November 2007",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "cc0_waiver": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    "cc0_title": "CC0 1.0 Universal",
    "epl2_title": "Eclipse Public License - v 2.0",
    "epl1_title": "Eclipse Public License - v 1.0",
    "reserved": "All rights reserved",
}

#: Names by which notices such as "This project is licensed under the ..." call a licence.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License", "Apache 2.0", "Apache License v2.0", "Apache 2 License"),
    "MIT": ("MIT License", "MIT Licence", "MIT", "MIT License (MIT)"),
    "ISC": ("ISC License", "ISC"),
    "BSD-2-Clause": ("BSD-2-Clause", "BSD-2-Clause License", "BSD 2-Clause \"Simplified\" License", "Simplified BSD License", "2-Clause BSD License"),
    "BSD-3-Clause": ("BSD-3-Clause", "BSD-3-Clause License", "BSD 3-Clause \"New\" or \"Revised\" License", "New BSD License", "Modified BSD License", "3-Clause BSD License"),
    "MPL-2.0": ("MPL-2.0", "MPL 2.0 License", "Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License, v"),
    "EPL-1.0": ("EPL-1.0", "Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, Version 1.0"),
    "EPL-2.0": ("EPL-2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License v. 2.0", "Eclipse Public License, Version 2.0"),
    "BSL-1.0": ("BSL-1.0", "Boost Software License", "Boost Software License 1.0", "Boost Software License, Version 1.0", "Boost Software License - Version 1.0", "Boost License"),
    "Zlib": ("Zlib", "zlib License", "zlib/libpng License"),
    "CC0-1.0": ("CC0-1.0", "CC0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal", "CC0 1.0 Universal License"),
    "Unlicense": ("Unlicense", "Unlicense License"),
    "CC-BY-4.0": ("CC-BY-4.0", "Creative Commons Attribution 4.0 International License", "Creative Commons Attribution 4.0 International"),
    "CC-BY-SA-4.0": ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License", "Creative Commons Attribution-ShareAlike 4.0 International"),
    "CC-BY-NC-4.0": ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License", "Creative Commons Attribution-NonCommercial 4.0 International"),
} | {
    f"{short}-{version}-{kind}": tuple(
        f"{name}{suffix}"
        for name in (f"{short}-{version}", f"{short}v{brief}", f"{short} v{version}", f"{long} v{version}", f"{long} v{brief}", f"{long}, version {version}", f"{long}, version {brief}", f"{long} {version}")
        for suffix in suffixes
    )
    for short, long, versions in (("GPL", "GNU General Public License", ("2.0", "3.0")), ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")), ("AGPL", "GNU Affero General Public License", ("3.0",)))
    for version in versions
    for brief in (version.removesuffix(".0"),)
    for kind, suffixes in (("only", ("", " only", " License")), ("or-later", (" or later", ", or any later version", " or (at your option) any later version")))
}

#: A licence and the sentences that state it, one right after the other.
RULES = (
    ("Apache-2.0", ("apache_notice",)),
    ("Apache-2.0", ("apache_header", "apache_comply")),
    ("Apache-2.0", ("apache_title", "apache_date")),
    ("MIT", ("mit_notice",)),
    ("MIT", ("mit_licensed",)),
    ("MIT", ("mit_grant", "mit_keep")),
    ("ISC", ("isc_grant",)),
    ("BSD-2-Clause", ("bsd_conditions", "bsd_source", "bsd_binary", "bsd_as_is")),
    ("BSD-3-Clause", ("bsd_conditions", "bsd_source", "bsd_binary", "bsd_names", "bsd_as_is")),
    ("GPL-3.0-only", ("gpl3_notice",)),
    ("GPL-3.0-or-later", ("gpl_grant",)),
    ("MPL-2.0", ("mpl_notice",)),
    ("MPL-2.0", ("mpl_title",)),
    ("BSL-1.0", ("boost_title",)),
    ("Zlib", ("zlib_grant",)),
    ("CC-BY-4.0", ("cc_by",)),
    ("CC-BY-4.0", ("cc_by_work",)),
    ("CC-BY-SA-4.0", ("cc_by_sa",)),
    ("CC-BY-NC-4.0", ("cc_by_nc",)),
    ("CC-BY-NC-4.0", ("cc_by_nc_work",)),
    ("GPL-2.0-or-later", ("gpl_free", "v2_later")),
    ("GPL-3.0-or-later", ("gpl_free", "v3_later")),
    ("LGPL-2.1-or-later", ("lgpl_free", "v21_later")),
    ("LGPL-2.1-or-later", ("lgpl21_grant",)),
    ("LGPL-3.0-or-later", ("lgpl_free", "v3_later")),
    ("LGPL-3.0-or-later", ("lgpl3_grant",)),
    ("AGPL-3.0-or-later", ("agpl_free", "v3_later")),
    ("AGPL-3.0-or-later", ("agpl3_grant",)),
    ("GPL-2.0-only", ("gpl_free", "v2_only")),
    ("GPL-3.0-only", ("gpl_free", "v3_only")),
    ("LGPL-2.1-only", ("lgpl_free", "v21_only")),
    ("LGPL-3.0-only", ("lgpl_free", "v3_only")),
    ("AGPL-3.0-only", ("agpl_free", "v3_only")),
    ("GPL-2.0-only", ("gpl_title", "v2_date")),
    ("GPL-3.0-only", ("gpl_title", "v3_date")),
    ("LGPL-2.1-only", ("lgpl_title", "v21_date")),
    ("LGPL-3.0-only", ("lgpl_title", "v3_date")),
    ("AGPL-3.0-only", ("agpl_title", "agpl_date")),
    ("Unlicense", ("unlicense",)),
    ("CC0-1.0", ("cc0_waiver",)),
    ("CC0-1.0", ("cc0_title",)),
    ("EPL-2.0", ("epl2_title",)),
    ("EPL-1.0", ("epl1_title",)),
    *((name, (f"under_{name}",)) for name in NAMES),
    ("all-rights-reserved", ("reserved",)),
)

#: Sentences that name a holder, by a part they all have, and how they read for any holder.
HOLDERS = (
    ("nor the names of", r"^(neither the names? of .*)?nor the names of (its |their |any |other )*contributors", "neither the name of the copyright holder nor the names of its contributors"),
    ("as is and any express", r"^.*as is and any express", "this software is provided by the copyright holders and contributors as is and any express"),
    ("waived all copyright", r"^to the extent possible under law .*waived all copyright and related or neighboring rights.*", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work"),
)
#: A notice around the name of a licence.
_NOTICE = (
    r"^(?:(?:this|the|our|all)(?: [a-z0-9]+){1,6} (?:is|are) |it is )?(?:free software )?(?:made |open source )?(?:licensed|licenced|released|distributed|available|published|provided) under "
    r"(?:the )?(?:terms of )?(?:the )?(.+?)(?: (?:see|which|that|as found|for details|license see) .*| for details| at your option)?$"
)

#: What stands between the names of several licences, and before the first; some names have an "or" of their own.
_BETWEEN = r" (?:and )?(?:or|and)(?: the)?(?: terms of the)? (?!later|revised|any later|at your)"
_BEFORE = "^(?:either|both|any)(?: of)?(?: the)? "

#: What ends a sentence: a mark before white space, or an empty line.
_MARKS = r"[.;:!?]+(?=\s|$)|\n\s*\n"


def _normal(sentence: str) -> str:
    return re.sub("[^a-z0-9]+", " ", sentence.lower()).strip()


def _identifiers(text: Column, ends: str) -> Column:
    """Identifiers of the known sentences of a lower-case text, in order."""
    known = F.create_map(*[F.lit(part) for name, sentence in SENTENCES.items() for part in (_normal(sentence), name)])
    named = F.create_map(*[F.lit(part) for key, name in {_normal(called): name for name, names in NAMES.items() for called in names}.items() for part in (key, f"under_{name}")])

    def identifier(sentence: Column) -> Column:
        found = F.try_element_at(known, sentence)
        for part, pattern, reads in HOLDERS:
            found = F.coalesce(found, F.when(F.contains(sentence, F.lit(part)), F.try_element_at(known, F.regexp_replace(sentence, pattern, reads))))
        return F.coalesce(found, F.when(F.contains(sentence, F.lit("ed under ")) | F.contains(sentence, F.lit("available under ")), called(F.regexp_extract(sentence, _NOTICE, 1))))

    def called(names: Column) -> Column:
        """The licence of that name, or several if each of a choice is known."""
        each = F.transform(F.split(F.regexp_replace(names, _BEFORE, ""), _BETWEEN), lambda name: F.try_element_at(named, name))
        return F.coalesce(F.try_element_at(named, names), F.when(F.forall(each, lambda name: name.isNotNull()), F.array_join(each, " ")))

    text = F.replace(text, F.lit("spdx-license-identifier:"), F.lit("licensed under "))
    text = F.regexp_replace(text, r"gpl([-v ]{0,2}[0-9.]+)\+", "gpl$1 or later")
    # Sentence ends become record separators, and all other marks spaces.
    plain = F.regexp_replace(F.regexp_replace(text, ends, "\x1e"), r"[^a-z0-9\x1e]+", " ")
    found = F.array_compact(F.transform(F.split(plain, "\x1e"), lambda s: identifier(F.trim(s))))
    return F.flatten(F.transform(found, lambda names: F.split(names, " ")))


def _stated(identifiers: Column) -> Column:
    """The licences whose rules the identifiers meet, in the order of ``RULES``."""
    row = F.concat(F.lit(" "), F.array_join(identifiers, " "), F.lit(" "))
    return F.array_compact(F.array(*[F.when(F.contains(row, F.lit(f" {' '.join(rule)} ")), name) for name, rule in RULES]))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, sentences, licenses) for every row of ``docs``.

    ``sentences`` has the identifiers of the known sentences in order; ``licenses``
    the licences stated, each once.  Sentences may be wrapped over lines, and a
    line without a full stop is a sentence too, so texts are read both ways.  Null
    and empty texts state nothing; rows are independent of each other.
    """
    lowered = docs.select(F.col(id_col), F.lower(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    read = lowered.select(id_col, _identifiers(F.col("text"), _MARKS).alias("wrapped"), _identifiers(F.col("text"), _MARKS.replace(r"\n\s*\n", r"\n")).alias("by_line"))
    longer = F.when(F.size("wrapped") > F.size("by_line"), F.col("wrapped")).otherwise(F.col("by_line"))
    return read.select(id_col, longer.alias("sentences"), F.array_union(_stated(F.col("wrapped")), _stated(F.col("by_line"))).alias("licenses"))
