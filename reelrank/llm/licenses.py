"""Licence notices found by their sentences.

A text is normalised and searched for the sentences that licence notices are made
of.  They begin and end at a break, and may be wrapped over several lines.  What
remains of a text is a short sequence of sentence numbers, in which ordered rules
recognise whole notices.  An earlier
rule takes its sentences away from later ones, so a full notice is never also
reported as the shorter one that it starts with.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What follows "licensed under the" and its like, by licence; normalised: lower-case letters and digits, single blanks.
SPOKEN_NAMES = {
    "Apache-2.0": ("apache license version 2 0", "apache license version 2 0 the license", "apache license 2 0", "apache 2 0 license", "apache license v2 0"),
    "MIT": ("mit license", "mit licence", "mit"),
    "BSD": ("bsd license", "2 clause bsd license", "3 clause bsd license", "bsd 2 clause license", "bsd 3 clause license", "new bsd license", "modified bsd license"),
    "ISC": ("isc license",),
    "GPL-2.0": ("gnu general public license version 2", "gnu general public license v2 0", "gnu gpl version 2", "gnu gpl v2", "gpl v2", "gplv2"),
    "GPL-3.0": ("gnu general public license version 3", "gnu general public license v3 0", "gnu gpl version 3", "gnu gpl v3", "gpl v3", "gplv3"),
    "LGPL-2.1": ("gnu lesser general public license version 2 1", "gnu lesser general public license v2 1", "gnu lgpl v2 1", "lgpl v2 1"),
    "LGPL-3.0": ("gnu lesser general public license version 3", "gnu lesser general public license v3 0", "gnu lgpl v3", "lgpl v3"),
    "AGPL-3.0": ("gnu affero general public license version 3", "gnu affero general public license v3 0", "gnu agpl v3", "agpl v3"),
    "MPL-2.0": ("mozilla public license version 2 0", "mozilla public license 2 0", "mozilla public license v 2 0"),
    "EPL-2.0": ("eclipse public license version 2 0", "eclipse public license 2 0", "eclipse public license v2 0"),
    "CC0-1.0": ("creative commons zero v1 0 universal", "cc0 1 0", "cc0"),
    "CC-BY-4.0": ("cc by 4 0", "creative commons attribution 4 0 international license"),
    "CC-BY-SA-4.0": ("cc by sa 4 0", "creative commons attribution sharealike 4 0 international license"),
    "CC-BY-NC-4.0": ("cc by nc 4 0", "creative commons attribution noncommercial 4 0 international license"),
    "CC-BY-NC-SA-4.0": ("cc by nc sa 4 0", "creative commons attribution noncommercial sharealike 4 0 international license"),
    "CC-BY-ND-4.0": ("cc by nd 4 0", "creative commons attribution noderivatives 4 0 international license"),
}

#: Identifiers of licence tags, where they are not the licence's name with or without "-only" or "-or-later".
TAGS = {"BSD-2-Clause": "BSD", "BSD-3-Clause": "BSD", "Unlicense": "Unlicense"}

#: Sentences of full notices.
_APACHE_TERMS = "you may not use this file except in compliance with the license"
_APACHE_COPY = "you may obtain a copy of the license at http www apache org licenses license 2 0"
_MIT_SHORT = "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software"
_MIT_GRANT = (
    _MIT_SHORT + " to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense"
    " and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions"
)
_MIT_NOTICE = "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"
_BSD_GRANT = "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"
_BSD_SOURCE = "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"
_ISC_GRANT = (
    "permission to use copy modify and {}distribute this software for any purpose with or without fee is hereby granted"
    " provided that the above copyright notice and this permission notice appear in all copies"
)
_MPL_TERMS = "this source code form is subject to the terms of the mozilla public license v 2 0"
_PUBLIC_DOMAIN = "this is free and unencumbered software released into the public domain"
_FREE_SOFTWARE = (
    "this {} is free software you can redistribute it and or modify it under the terms of the gnu {}general public license as published by the free software foundation"
)
_LATER = " either version {} of the license or at your option any later version"
_RESERVED = "all rights reserved"

#: Stands for "licensed under the" and its like in normalised texts, which have no capitals.
_GRANTED = "GRANTED "


def _rules() -> list[tuple[str, tuple[str, ...]]]:
    """Licences by the sentences that must follow each other, the most specific first."""
    apache = _GRANTED + "apache license version 2 0"
    whole = [
        *[("Apache-2.0", (start, _APACHE_TERMS, *end)) for end in ((_APACHE_COPY,), ()) for start in (apache + " the license", apache)],
        ("MIT", (_MIT_GRANT, _MIT_NOTICE)), ("MIT", (_MIT_SHORT, _MIT_NOTICE)), ("MIT", (_MIT_GRANT,)), ("MIT", (_MIT_SHORT,)),
        ("BSD", (_BSD_GRANT, _BSD_SOURCE)), ("BSD", (_BSD_GRANT,)),
        *[("ISC", (_ISC_GRANT.format(x),)) for x in ("or ", "")],
        ("MPL-2.0", (_MPL_TERMS,)), ("Unlicense", (_PUBLIC_DOMAIN,)),
    ]
    for thing in ("program", "library", "software", "file"):
        for kind, short, versions in (("", "GPL", ("2", "3")), ("lesser ", "LGPL", ("2 1", "3")), ("affero ", "AGPL", ("3",))):
            start = _FREE_SOFTWARE.format(thing, kind)
            names = [f"{short}-{v.replace(' ', '.') if ' ' in v else v + '.0'}" for v in versions]
            whole += [(name, (start + _LATER.format(v),)) for name, v in zip(names, versions)] + [(short, (start,))]
    # Holders who grant a licence often reserve all other rights just before.
    rules = [(name, (_RESERVED, *sentences)) for name, sentences in whole] + whole
    rules += [(name, (_GRANTED + spoken,)) for name, all_spoken in SPOKEN_NAMES.items() for spoken in all_spoken]
    tags = TAGS | {name + end: name for name in SPOKEN_NAMES for end in (("", "-only", "-or-later") if "GPL" in name else ("",))}
    rules += [(name, ("spdx license identifier " + re.sub("[^a-z0-9]+", " ", tag.lower()),)) for tag, name in tags.items()]
    return [*rules, ("proprietary", (_RESERVED,))]


_BY_SENTENCE = _rules()
SENTENCES = tuple(dict.fromkeys(sentence for _, sentences in _BY_SENTENCE for sentence in sentences))
#: The rules by the numbers of their sentences.
RULES = tuple((name, tuple(map(SENTENCES.index, sentences))) for name, sentences in _BY_SENTENCE)

#: The start of a sentence that puts something under a licence, up to the licence's name.
_GRANT = (
    r"(?<=\n)(?:(?:[a-z0-9]++ ){0,8}?(?:is|are)[ \n])?(?:licensed|released|distributed|published|available|provided)[ \n]under[ \n]"
    r"(?:the[ \n]terms[ \n]of[ \n])?(?:(?:the|an?)[ \n])?"
)
#: What often follows the licence's name.
_SEE_FILE = r"[ \n]see[ \n](?:the[ \n])?license(?:[ \n](?:md|txt|file))*(?:[ \n]for[ \n](?:more[ \n])?(?:details|information))?(?=\n)"

#: A known sentence between two breaks; breaks inside it, as after "v." or at the end of a line, do not matter.
_KNOWN = r"(?<=\n)(?:" + "|".join(sorted(SENTENCES, key=len, reverse=True)).replace(" ", r"[ \n]") + r")(?=\n)"


def _sequence(ids) -> str:
    return "".join(f"<{i}>" for i in ids)


def _numbers(text: Column) -> Column:
    """The known sentences of a text in order, written like ``<5><6>``."""
    known = F.create_map(*(F.lit(x) for i, sentence in enumerate(SENTENCES) for x in (sentence, _sequence([i]))))
    broken = F.regexp_replace(F.concat(F.lit("\n"), F.lower(text), F.lit("\n")), r"[.!?;:](?=\s)", "\n")
    plain = F.regexp_replace(F.regexp_replace(broken, r"[^a-z0-9\n]+", " "), r" ?\n[ \n]*", "\n")
    plain = F.regexp_replace(F.regexp_replace(plain, _GRANT, _GRANTED), _SEE_FILE, "")
    found = F.transform(F.regexp_extract_all(plain, F.lit(_KNOWN), F.lit(0)), lambda s: F.element_at(known, F.translate(s, "\n", " ")))
    # Every known sentence has one of these words, and most texts have none.
    return F.when(text.rlike("(?i)licen|reserved|permi|redistrib|unencumbered|under"), F.array_join(found, "")).otherwise("")


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licences that each text declares, one row per row of ``docs``.

    Returns ``doc_id``, ``licenses`` (distinct names, in the order of the rules)
    and ``sentences`` (the number of known licence sentences).  Sentences begin
    and end at line breaks or after ``.``, ``!``, ``?``, ``;`` and ``:``; case,
    punctuation and line breaks within them do not matter.  Null and empty texts declare nothing.
    """
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(_sequence(ids)).alias("ids")) for name, ids in RULES))
    found = F.aggregate(
        rules,
        F.struct(F.col("numbers").alias("rest"), F.array().cast("array<string>").alias("names")),
        lambda s, r: F.when(
            F.contains(s["rest"], r["ids"]),
            F.struct(F.replace(s["rest"], r["ids"], F.lit("|")).alias("rest"), F.array_append(s["names"], r["name"]).alias("names")),
        ).otherwise(s),
        lambda s: F.array_distinct(s["names"]),
    )
    numbers = docs.select(F.col(id_column).alias("doc_id"), _numbers(F.coalesce(F.col(text_column), F.lit(""))).alias("numbers"))
    # Few texts hold any known sentence, and only those go through the rules.
    none = F.array().cast("array<string>")
    return numbers.select(
        "doc_id", F.when(F.col("numbers") == "", none).otherwise(found).alias("licenses"), F.regexp_count("numbers", F.lit("<")).cast("long").alias("sentences")
    )
