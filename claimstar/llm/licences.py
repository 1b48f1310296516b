"""Recognise software and content licences by their sentences.

Each sentence of a text is normalised (letters and digits in lower case, one
space between words, no comment marks) and looked up among known licence
sentences. The sequence of sentence names is then matched against rules: a rule
names the sentences that must follow one another, other sentences may stand
between them. Rules of one family are ordered from the most to the least
specific and the first match counts. Everything is a column expression: one
scan, no shuffle, no Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.llm.text import read_documents, text_or_empty

#: Known licence sentences by name, as the licences print them and `SENTENCE_END` cuts them.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-notice-2": "Licensed under the MIT License.",
    "mit-notice-3": "This project is licensed under the MIT License.",
    "mit-spdx": "SPDX-License-Identifier: MIT",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-keep": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-comply": "you may not use this file except in compliance with the License.",
    "apache-title": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "apache-spdx": "SPDX-License-Identifier: Apache-2.0",
    "bsd-use": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-2-spdx": "SPDX-License-Identifier: BSD-2-Clause",
    "bsd-3-spdx": "SPDX-License-Identifier: BSD-3-Clause",
    "gpl-3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-2-notice": "This work is licensed under the GNU General Public License, version 2.",
    "gpl-free": "This program is free software:",
    "gpl-3-grant": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-grant": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation;",
    "gpl-2-version": "either version 2 of the License, or (at your option) any later version.",
    "gpl-3-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "gpl-2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "gpl-3-spdx": "SPDX-License-Identifier: GPL-3.0-or-later",
    "gpl-3-only-spdx": "SPDX-License-Identifier: GPL-3.0-only",
    "gpl-2-spdx": "SPDX-License-Identifier: GPL-2.0-or-later",
    "gpl-2-only-spdx": "SPDX-License-Identifier: GPL-2.0-only",
    "lgpl-free": "This library is free software;",
    "lgpl-grant": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation;",
    "lgpl-2.1-version": "either version 2.1 of the License, or (at your option) any later version.",
    "lgpl-3-version": "either version 3 of the License, or (at your option) any later version.",
    "lgpl-3-grant": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl-3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl-2.1-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "lgpl-3-spdx": "SPDX-License-Identifier: LGPL-3.0-or-later",
    "lgpl-2.1-spdx": "SPDX-License-Identifier: LGPL-2.1-or-later",
    "agpl-3-grant": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "agpl-3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "agpl-3-spdx": "SPDX-License-Identifier: AGPL-3.0-or-later",
    "mpl-title": "Mozilla Public License Version 2.0",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl-spdx": "SPDX-License-Identifier: MPL-2.0",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-long": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
    "cc-by-sa-long": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-nc-long": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "cc0-notice": "Released under CC0 1.0.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "boost-notice": "Distributed under the Boost Software License, Version 1.0.",
    "boost-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
}

#: Per family: (licence, sentences in order), the most specific rule first.
RULES = {
    "MIT": [("MIT", ["mit-grant", "mit-keep"]), ("MIT", ["mit-notice"]), ("MIT", ["mit-notice-2"]),
            ("MIT", ["mit-notice-3"]), ("MIT", ["mit-spdx"])],
    "ISC": [("ISC", ["isc-grant"])],
    "Apache": [("Apache-2.0", ["apache-grant", "apache-comply"]), ("Apache-2.0", ["apache-notice"]),
               ("Apache-2.0", ["apache-title"]), ("Apache-2.0", ["apache-spdx"])],
    "BSD": [("BSD-3-Clause", ["bsd-use", "bsd-source", "bsd-binary", "bsd-names"]),
            ("BSD-2-Clause", ["bsd-use", "bsd-source", "bsd-binary"]),
            ("BSD-3-Clause", ["bsd-3-spdx"]), ("BSD-2-Clause", ["bsd-2-spdx"])],
    "GPL": [("GPL-3.0", ["gpl-free", "gpl-3-grant"]), ("GPL-3.0", ["gpl-3-notice"]), ("GPL-3.0", ["gpl-3-title"]),
            ("GPL-3.0", ["gpl-3-spdx"]), ("GPL-3.0", ["gpl-3-only-spdx"]),
            ("GPL-2.0", ["gpl-free", "gpl-grant", "gpl-2-version"]), ("GPL-2.0", ["gpl-2-notice"]),
            ("GPL-2.0", ["gpl-2-title"]), ("GPL-2.0", ["gpl-2-spdx"]), ("GPL-2.0", ["gpl-2-only-spdx"])],
    "LGPL": [("LGPL-3.0", ["lgpl-3-grant"]), ("LGPL-3.0", ["lgpl-grant", "lgpl-3-version"]), ("LGPL-3.0", ["lgpl-3-title"]),
             ("LGPL-3.0", ["lgpl-3-spdx"]), ("LGPL-2.1", ["lgpl-free", "lgpl-grant", "lgpl-2.1-version"]),
             ("LGPL-2.1", ["lgpl-2.1-title"]), ("LGPL-2.1", ["lgpl-2.1-spdx"])],
    "AGPL": [("AGPL-3.0", ["agpl-3-grant"]), ("AGPL-3.0", ["agpl-3-title"]), ("AGPL-3.0", ["agpl-3-spdx"])],
    "MPL": [("MPL-2.0", ["mpl-notice"]), ("MPL-2.0", ["mpl-title"]), ("MPL-2.0", ["mpl-spdx"])],
    "zlib": [("Zlib", ["zlib-grant"])],
    "Boost": [("BSL-1.0", ["boost-notice"]), ("BSL-1.0", ["boost-title"])],
    "CC": [("CC-BY-NC-4.0", ["cc-by-nc-notice"]), ("CC-BY-NC-4.0", ["cc-by-nc-long"]),
           ("CC-BY-SA-4.0", ["cc-by-sa-notice"]), ("CC-BY-SA-4.0", ["cc-by-sa-long"]),
           ("CC-BY-4.0", ["cc-by-notice"]), ("CC-BY-4.0", ["cc-by-long"]), ("CC0-1.0", ["cc0-notice"])],
    "Unlicense": [("Unlicense", ["unlicense-grant"])],
}

#: A sentence ends at . ; : ! or ? before white space, or at an empty line, but not inside "v. 2.0".
SENTENCE_END = r"(?<=[.;:!?])(?!(?<=\bv\.)\s+\d)\s+|\n\s*\n"


#: Comment marks at the start of a line.
COMMENT_MARK = r"(?m)^[ \t]*(?:#+|//+|/?\*+/?|;+|--+|%+)"
#: A copyright line is a sentence of its own, with or without an end mark.
COPYRIGHT_LINE = r"(?im)^([ \t]*copyright[ \t]*(?:\(c\)|©|\d{4}).*)$"
#: The sentence that protects names reads the same whoever is named in it.
NAMED = r"^neither the names? of .+ nor the names of (?:its|their) contributors"
ANY_NAME = "neither the name of the copyright holder nor the names of its contributors"


def normalised(text: str) -> str:
    """The form in which sentences are compared; `_normal` is its column twin."""
    return re.sub(NAMED, ANY_NAME, re.sub(r"[^a-z0-9]+", " ", text.lower()).strip())


def _normal(sentence: Column) -> Column:
    return F.regexp_replace(F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " ")), NAMED, ANY_NAME)


def licence_sentences(text: Column) -> Column:
    """Names of the known licence sentences in a text, in order.

    A sentence may run over several lines. A sentence without an end mark
    before it is still found when it fills a line of its own.
    """
    names = {normalised(s): name for name, s in SENTENCES.items()}
    known = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    # Normalising removes characters and never adds any, so shorter pieces cannot match.
    least = min(map(len, names))
    # An SPDX tag holds a colon before white space: such tags stay whole.
    text = F.regexp_replace(text, r"(?i)(SPDX-License-Identifier):\s*", "$1-")
    text = F.regexp_replace(F.regexp_replace(text, COMMENT_MARK, ""), COPYRIGHT_LINE, "$1\n\n")
    pieces = F.split(text, SENTENCE_END)
    whole = F.filter(pieces, lambda s: F.length(s) >= least)
    lines = F.flatten(F.transform(whole, lambda s: F.when(
        F.contains(s, F.lit("\n")), F.concat(F.array(s), F.split(s, "\n"))).otherwise(F.array(s))))
    found = F.transform(F.filter(lines, lambda s: F.length(s) >= least), lambda s: F.try_element_at(known, _normal(s)))
    return F.filter(found, lambda name: name.isNotNull())


def matched_licences(sentences: Column) -> Column:
    """Licences whose rule matches a sequence of sentence names."""
    line = F.concat(F.lit("|"), F.array_join(sentences, "||"), F.lit("|"))
    families = []
    for rules in RULES.values():
        choice = F
        for licence, names in rules:
            choice = choice.when(line.like("%" + "%".join(f"|{n}|" for n in names) + "%"), licence)
        families.append(choice)
    return F.array_compact(F.array(*families))


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licences named or granted in each document.

    Returns one row per input row: doc_id, licences (array, empty when none)
    and sentences (the names of the licence sentences found, in order). NULL
    and empty texts have no licences. Other columns are ignored.
    """
    found = docs.select("doc_id", licence_sentences(text_or_empty()).alias("sentences"))
    return found.select("doc_id", matched_licences(F.col("sentences")).alias("licences"), "sentences")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences found in every document."""
    return scan_licences(read_documents(spark, folder))
