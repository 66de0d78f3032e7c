"""Licence scan: trained passage classifiers with template comparison.

A paragraph ends at a blank line; wrapped lines belong together.  Its words are
read in overlapping passages, so a long text without breaks is no obstacle.
Each licence family has a logistic regression of its own over the words and
word pairs of a passage, so one passage can declare several licences.  They
learn from declarations, standard notices, full licence texts, and sentences
that only mention a licence; part is held back to calibrate how sure each must
be.  A prediction counts only if the passage also holds a name of the licence,
or most of a piece of its notices or text.  One more classifier, calibrated like
the others, tells declarations of any other licence, which are reported as
unknown.  What a clause says not to apply is left out before words are read.
All steps are DataFrame operations inside the JVM.
"""

from __future__ import annotations

import json
from functools import reduce
from itertools import permutations
from operator import or_
from pathlib import Path

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlens.llm.common import read_table, written

CONFIRMED_FROM = 0.75  # share of the words and pairs of a template that a passage must hold
PIECE = 30             # words of a template at most
PASSAGE = 2 * PIECE    # words of a passage; one starts every PIECE words, so each template fits into one
TEXTS = Path(__file__).with_name("licences")  # full texts, one file a family

# Short declarations by licence family.
DECLARATIONS = {
    "MIT": (
        "Released under the MIT License.", "Licensed under the MIT license.",
        "This project is distributed under the terms of the MIT License.", "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0.",
        "Distributed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at apache.org/licenses/LICENSE-2.0"),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the GNU General Public License version 3.", "Licensed under the GPL version 3.",
        "SPDX-License-Identifier: GPL-3.0", "Distributed under the terms of the GNU GPL v3."),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "Released under the GNU General Public License version 2.", "Licensed under the GPL version 2.",
        "SPDX-License-Identifier: GPL-2.0", "Distributed under the terms of the GNU GPL v2."),
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "Released under the GNU Affero General Public License version 3.", "Licensed under the AGPL version 3.",
        "SPDX-License-Identifier: AGPL-3.0", "Distributed under the terms of the GNU AGPL v3."),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License.", "Released under the LGPL.",
        "Distributed under the GNU Lesser General Public License version 2.1.",
        "SPDX-License-Identifier: LGPL-2.1", "This library is licensed under the LGPL version 3."),
    "BSD": (
        "Licensed under the BSD 3-Clause License.", "Released under the BSD License.",
        "Distributed under the 2-clause BSD license.", "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    "MPL-2.0": (
        "This file is subject to the terms of the Mozilla Public License, version 2.0.",
        "Licensed under the Mozilla Public License 2.0.", "Released under the MPL 2.0.",
        "SPDX-License-Identifier: MPL-2.0", "Distributed under the Mozilla Public License."),
    "CC-BY": (
        "Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 License.",
        "Released under CC BY 3.0.", "SPDX-License-Identifier: CC-BY-4.0", "Available under Creative Commons Attribution."),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.", "This work is licensed under Creative Commons Attribution-ShareAlike 4.0.",
        "Released under CC BY-SA 3.0.", "SPDX-License-Identifier: CC-BY-SA-4.0",
        "Available under Creative Commons Attribution-ShareAlike."),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.", "This work is licensed under Creative Commons Attribution-NonCommercial 4.0.",
        "Released under CC BY-NC 3.0.", "SPDX-License-Identifier: CC-BY-NC-4.0",
        "Available under Creative Commons Attribution-NonCommercial."),
    "public domain": (
        "This work is dedicated to the public domain.", "Released into the public domain.",
        "Released under CC0 1.0.", "SPDX-License-Identifier: CC0-1.0", "No rights reserved; public domain dedication."),
    "all rights reserved": (
        "All rights reserved.", "Copyright by the authors. All rights reserved.",
        "All rights reserved by the publisher.", "Alle Rechte vorbehalten.", "Tous droits réservés.",
        "Todos los derechos reservados."),
}
# Ordinary sentences, some of which use words of the declarations.
OTHER_SENTENCES = (
    "The train was late and the passengers waited in the rain.", "She renewed her driving license last week.",
    "A copy of the letter was released to the public.", "The new version of the song was released in May.",
    "General Grant read the terms in public.", "He works at a commercial bank in the city.",
    "The clause was removed from the contract.", "The restaurant is licensed to sell wine.",
    "Source water and binary stars are unrelated subjects.", "Fishing without a license is forbidden here.",
    "Human rights were discussed at the meeting.", "A table was reserved for all of us.",
    "The apache helicopter landed near the lake.", "The students of MIT built a small robot.",
    "The work is done and the software runs.", "Version 2 of the plan was better than version 3.",
    "The library is open to the public on Sunday.", "Permission to enter was not granted.",
    "The domain name expired in March.", "Free of charge, the museum opens on Monday.",
    "Der Führerschein wurde gestern verlängert.", "Le musée est ouvert au public le dimanche.",
    "La biblioteca está abierta los domingos.", "Under the terms of the deal both sides withdrew.",
    "All rights reserved for members are listed in the statute.", "All rights reserved to the states remain with them.",
    "The lawyer explained all rights reserved for tenants.", "All rights reserved for guests end at noon.",
    "All rights reserved for children must be respected.", "She studied at MIT and renewed her driving license there.",
    "The MIT students were released early.", "The trade was licensed under an old city law.",
    "Doctors are licensed under state rules.", "The film was released under a new title.",
)
# Names that declarations give the licences.
NAMES = {
    "MIT": ("MIT License", "MIT licence", "Expat License", "MIT/X11 license", "MIT-style license"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license", "Apache-2.0",
                   "Apache License v2.0", "Apache Software License 2.0"),
    "GPL-3.0": ("GNU General Public License version 3", "GNU General Public License v3.0", "GNU GPL version 3",
                "GPL version 3", "GPL v3", "GPLv3", "GPL-3", "GPL-3.0", "GPL-3.0-or-later", "GPL-3.0-only", "GPLv3+"),
    "GPL-2.0": ("GNU General Public License version 2", "GNU General Public License v2.0", "GNU GPL version 2",
                "GPL version 2", "GPL v2", "GPLv2", "GPL-2", "GPL-2.0", "GPL-2.0-or-later", "GPL-2.0-only", "GPLv2+"),
    "AGPL-3.0": ("GNU Affero General Public License", "GNU Affero General Public License version 3", "GNU AGPL version 3",
                 "AGPL version 3", "AGPL v3", "AGPLv3", "AGPL", "AGPL-3.0", "AGPL-3.0-or-later", "AGPL-3.0-only", "AGPLv3+"),
    "LGPL": ("GNU Lesser General Public License", "GNU Library General Public License", "LGPL", "LGPLv3", "LGPLv2.1",
             "LGPL-2.1", "LGPL-3.0", "LGPL-2.1-or-later", "LGPL-3.0-or-later"),
    "BSD": ("BSD License", "BSD 3-Clause License", "BSD 2-Clause License", "3-clause BSD license", "BSD-3-Clause",
            "BSD-2-Clause", "BSD-style license", "New BSD License"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0",
                "Mozilla Public License", "MPL 2.0", "MPL-2.0"),
    "CC-BY": ("CC BY 4.0", "CC BY 3.0", "CC-BY-4.0", "CC-BY", "Creative Commons Attribution 4.0",
              "Creative Commons Attribution License", "Creative Commons Attribution 3.0"),
    "CC-BY-SA": ("CC BY-SA 4.0", "CC BY-SA 3.0", "CC-BY-SA-4.0", "CC-BY-SA", "Creative Commons Attribution-ShareAlike",
                 "Creative Commons Attribution-Share Alike"),
    "CC-BY-NC": ("CC BY-NC 4.0", "CC BY-NC 3.0", "CC-BY-NC-4.0", "CC-BY-NC",
                 "Creative Commons Attribution-NonCommercial", "Creative Commons Attribution-Non Commercial"),
    "public domain": ("public domain", "CC0", "CC0 1.0", "CC0-1.0", "Creative Commons Zero", "Unlicense"),
    "all rights reserved": ("All rights reserved",),
}
# Names so short that they count only beside one of LICENCE_WORDS.
SHORT_NAMES = {"MIT": ("MIT", "Expat"), "Apache-2.0": ("Apache 2.0", "Apache2"), "BSD": ("BSD",)}
LICENCE_WORDS = ("license", "licence", "licensed", "licenced", "licenses", "spdx-license-identifier")
# Licences outside the families; the last four are held back to calibrate.
UNKNOWN = "unknown"
OTHER_NAMES = ("Public License", "Community License", "Open Source License", "Eclipse Public License 2.0", "EPL-2.0",
               "Common Development and Distribution License", "CDDL-1.0", "ISC License",
               "zlib License", "Boost Software License 1.0", "Artistic License 2.0", "SIL Open Font License", "PostgreSQL License",
               "Acme Community License", "Server Side Public License", "Microsoft Public License", "Python Software Foundation License",
               "European Union Public Licence 1.2", "Example Source License", "Academic Free License 3.0", "BSL-1.1")
NOTICES = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License.",),
    "GPL-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",),
    "GPL-2.0": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",),
    "AGPL-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
        "(at your option) any later version.",),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",),
    "public domain": (
        "The author places this work in the public domain and disclaims all copyright.",
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work."),
}
# What declares a licence, and what only mentions it; the last two of each are
# held back to calibrate.
DECLARING = ("Licensed under the {}.", "Released under {}.", "This project is distributed under the terms of the {}.",
             "License: {}", "Licence: {}", "SPDX-License-Identifier: {}", "The code is available under the {}.",
             "Use of this source code is governed by a {} that can be found in the LICENSE file.", "{} licensed.",
             "This software is covered by the {}; see the file LICENSE.", "You may use this work under the {}.")
MENTIONING = ("{}", "A lecture compared the {} with older texts.", "She wrote a book about the history of the {}.",
              "Critics say that the {} is too long.", "Who wrote the {}, and when?", "The {} was discussed at the meeting.",
              "Many readers find the {} hard to understand.", "The article explains what the {} means.")
# What a declaration of an unnamed licence holds at least.
DECLARING_WORDS = ("licensed under", "released under license", "released under licence", "distributed under license",
                   "available under license", "covered by license", "license:", "licence:", "SPDX-License-Identifier", "use under license")
NEGATED = (r"(?i)(?:\b(?:not|never|no longer)|n't)\s+(?:\w+\s+){0,2}?(?:licen[cs]ed?|released?|available|distributed?|covered|published?)"
           r"(?:\s+\w+){0,3}?\s+(?:under|by)\b[^.;,]*")
STOP_WORDS = ("a an and are at in into is it may not of on or the this to was with you").split()
# Words of licensing.  Every template has one of them, and a passage without any
# declares nothing.  Each pattern stands beside letters that all its matches hold;
# looking for these takes a fraction of the time.
HINT_PATTERNS = {
    "licen": "licen[cs]", "cc": "cc.?by|cc0", "commons": r"creative\W+commons", "domain": r"public\W+domain",
    "code": r"(?:object|source)\W+code", "corresponding": r"corresponding\W+source", "combined": r"combined\W+work",
    "applicable": r"applicable\W+law", "notices": r"legal\W+notices", "normally": r"normally\W+used",
    "faith": r"good\W+faith", "object": r"object\W+file", "shared": r"shared\W+librar", "linked": r"linked\W+directly",
    "authorization": r"permanent\W+authorization",
} | {word: word for word in (
    "copyright", "copies", "permi", "distribut", "warrant", "software", "gpl", "apache", "mozilla", "mpl", "bsd", "spdx",
    "rights", "rechte", "droits", "derechos", "executable", "derivative", "negligen", "contributor", "recipient", "waiver",
    "convey", "tangible", "non-consumer", "identifiable", "constitute", "well-defined", "interface-compatible")}
HINTS = "(?i)" + "|".join(HINT_PATTERNS.values())
FAMILIES = (*DECLARATIONS, UNKNOWN)


def has_hint(text: Column) -> Column:
    """Whether ``text`` matches ``HINTS``.  A pattern is only tried on texts that
    hold its letters."""
    def hinted(low: Column) -> Column:
        return reduce(or_, (low.contains(letters) if letters == pattern else low.contains(letters) & low.rlike(pattern)
                            for letters, pattern in HINT_PATTERNS.items()))

    # The array of one binds the text in lower case, which is read many times.
    return F.exists(F.array(F.lower(text)), hinted)


def words_of(text: Column) -> Column:
    """Lower-case words without function words and negated clauses, cut at white
    space, some punctuation, comment marks, and full stops that end a word."""
    words = F.split(F.lower(F.regexp_replace(text, NEGATED, " ")), r"""(?:[\s,;:()"'`/*#<>]|\.(?=\s|$))+""")
    return F.filter(words, lambda w: ~w.isin("", *STOP_WORDS))


def pieces_of(words: Column, length: int) -> Column:
    """Runs of ``length`` words, one from every ``PIECE`` words on."""
    last = F.greatest(F.size(words) - 1 - (length - PIECE), F.lit(0))
    return F.transform(F.sequence(F.lit(0), last, F.lit(PIECE)), lambda at: F.slice(words, at + 1, length))


def word_grams(words: Column) -> Column:
    """The ``words`` and the pairs in which they follow each other."""
    rest = F.greatest(F.size(words) - 1, F.lit(0))
    return F.array_distinct(F.concat(words, F.zip_with(
        F.slice(words, 1, rest), F.slice(words, 2, rest), lambda a, b: F.concat_ws(" ", a, b))))


def _examples(spark: SparkSession) -> DataFrame:
    """Pieces of all example texts: their ``grams``, the ``families`` that they
    declare, ``part`` (1 for those held back to calibrate, null for those that
    are templates only), and ``needed``, the share of the grams that confirms
    ``families`` (null if it is no template).  Pieces that the full texts of
    several families share declare none of them and are left out."""
    rows = []
    add = lambda text, families, part=0, needed=None, whole=False, pairs=True: rows.append(
        {"text": text, "families": families, "part": part, "needed": needed, "whole": whole, "pairs": pairs})

    def add_sentences(name, family, held_back=False):
        for frames, families in ((DECLARING, [family]), (MENTIONING, [])):
            for i, frame in enumerate(frames):
                add(frame.format(name), families, int(held_back or i >= len(frames) - 2))

    def identifier(family):
        return SHORT_NAMES[family][0] if family in ("MIT", "BSD") else next(
            (n for n in NAMES[family] if "-" in n and " " not in n), NAMES[family][0])

    for i, name in enumerate(OTHER_NAMES):
        add_sentences(name, UNKNOWN, i >= len(OTHER_NAMES) - 4)
    for text in DECLARING_WORDS:
        add(text, [UNKNOWN], None, 1.0, pairs=False)
    for family, names in SHORT_NAMES.items():
        for name in names:
            add_sentences(name, family)
            for word in LICENCE_WORDS:
                add(f"{name} {word}", [family], None, 1.0, pairs=False)
    for family in DECLARATIONS:
        for name in NAMES[family]:
            add(name, [family], None, 1.0)
            if family != "all rights reserved":
                add_sentences(name, family)
        for i, text in enumerate((*DECLARATIONS[family], *NOTICES.get(family, ()))):
            add(text, [family], int(i == 1), CONFIRMED_FROM)
        if (file := TEXTS / f"{family}.txt").exists():
            add(file.read_text(encoding="utf-8"), [family], 0, CONFIRMED_FROM, True)
    for first, second in permutations([f for f in DECLARATIONS if f != "all rights reserved"], 2):
        for frame in ("Licensed under the {} or the {}.", "Licensed under either of {} or {} at your option."):
            add(frame.format(NAMES[first][0], NAMES[second][0]), [first, second])
        for frame in ("Dual licensed under {} or {}.", "License: {} OR {}"):
            add(frame.format(identifier(first), identifier(second)), [first, second])
        add(f"The {NAMES[first][0]} and the {NAMES[second][0]} differ in length.", [])
    for i, text in enumerate(OTHER_SENTENCES):
        add(text, [], int(i % 5 == 4))
    kind = "array<struct<text: string, families: array<string>, part: int, needed: double, whole: boolean, pairs: boolean>>"
    texts = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), kind)))
    pieces = texts.select("families", "part", "needed", "whole", "pairs", F.explode(
        pieces_of(words_of(F.col("text")), PIECE)).alias("words")).where(F.size("words") > 0).select(
        "families", "part", "needed", "whole", F.when(F.col("pairs"), word_grams(F.col("words"))).otherwise(
            F.array_distinct("words")).alias("grams"),
        has_hint(F.concat_ws(" ", "words")).alias("hinted"))
    texts = pieces.where("whole").groupBy(F.col("families").alias("others")).agg(
        F.array_distinct(F.flatten(F.collect_list("grams"))).alias("text_grams"))
    shared = F.col("whole") & (F.col("families") != F.col("others")) & (
        F.size(F.array_intersect("grams", "text_grams")) >= CONFIRMED_FROM * F.size("grams"))
    return written(pieces.join(F.broadcast(texts), shared, "left_anti").drop("whole"), "licence-examples")


def _chance(family: str) -> str:
    return f"chance_{FAMILIES.index(family)}"


def train_licence_model(examples: DataFrame) -> tuple[PipelineModel, dict[str, float]]:
    """Fit one classifier a family on ``examples``.  Returns them, and the
    probability from which each family is accepted: half way between the
    surest mistake on held-back texts that do not declare it and the mean
    certainty about those that do."""
    labelled = examples.select("*", *(F.array_contains("families", family).cast("double").alias(f"is_{_chance(family)}")
                                      for family in FAMILIES))
    counter = CountVectorizer(inputCol="grams", outputCol="features", binary=True, minDF=1.0).fit(labelled)
    training = counter.transform(labelled.where("part = 0")).coalesce(1).cache()
    stages = [counter, *(LogisticRegression(
        labelCol=f"is_{_chance(family)}", probabilityCol=_chance(family), predictionCol="", rawPredictionCol="",
        maxIter=50, regParam=0.0005, family="binomial").fit(training) for family in FAMILIES)]
    training.unpersist()
    model = PipelineModel(stages)
    tested = model.transform(labelled.where("part = 1"))
    sums = []
    for family in FAMILIES:
        chance, declared = vector_to_array(_chance(family))[1], F.col(f"is_{_chance(family)}") > 0
        sums += [F.max(F.when(~declared, chance)), F.avg(F.when(declared, chance))]
    found = tested.agg(*sums).first()
    return model, {family: (found[2 * i] + found[2 * i + 1]) / 2 for i, family in enumerate(FAMILIES)}


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence declarations in every row of ``docs``.

    Returns ``doc_id``, ``licences`` (the families found, in alphabetical
    order, ``unknown`` for any other, an empty list if none), ``n_declarations`` (paragraphs that declare
    one) and ``least_chance`` (the probability of the least sure declaration,
    else null).  A null text declares nothing.  Repeated rows give repeated
    results; columns other than ``doc_id`` and ``text`` are ignored."""
    examples = _examples(docs.sparkSession)
    model, accepted_from = train_licence_model(examples)
    key = F.xxhash64("doc_id", "text")
    paragraphs = docs.where(has_hint(F.col("text"))).select(
        key.alias("key"), F.posexplode(F.split("text", r"\n[\s*#/;]*\n")).alias("paragraph", "lines")).where(
        has_hint(F.col("lines")))
    passages = paragraphs.select("key", "paragraph", F.explode(pieces_of(words_of(F.col("lines")), PASSAGE)).alias("words"))
    grams = passages.where(has_hint(F.concat_ws(" ", "words"))).select(
        "key", "paragraph", word_grams(F.col("words")).alias("grams"))
    accepted = F.filter(F.array(*(
        F.struct(F.lit(family).alias("licence"), vector_to_array(_chance(family))[1].alias("chance"),
                 F.lit(accepted_from[family]).alias("least")) for family in FAMILIES)), lambda x: x.chance >= x.least)
    predicted = model.transform(grams).select("key", "paragraph", "grams", F.inline(accepted))
    # Pieces of the texts above: always small.
    templates = examples.where("hinted and needed is not null and size(families) = 1").groupBy(
        F.col("families")[0].alias("licence")).agg(F.collect_set(F.struct("needed", "grams")).alias("templates"))
    holds = F.exists("templates", lambda t: F.size(F.array_intersect("grams", t.grams)) >= t.needed * F.size(t.grams))
    confirmed = predicted.join(F.broadcast(templates), "licence").where(holds)
    families = confirmed.groupBy("key", "paragraph", "licence").agg(F.max("chance").alias("chance")).groupBy(
        "key", "paragraph").agg(F.collect_list(F.struct("licence", "chance")).alias("all"))
    # A paragraph is unknown only if it declares no licence that is known.
    known = F.filter("all", lambda x: x.licence != UNKNOWN)
    found = families.select("key", "paragraph", F.inline(F.when(F.size(known) > 0, known).otherwise(F.col("all")))).groupBy("key").agg(
        F.sort_array(F.collect_set("licence")).alias("licences"),
        F.count_distinct("paragraph").alias("n_declarations"), F.min("chance").alias("least_chance"))
    return docs.select("doc_id", key.alias("key")).join(found, "key", "left").select(
        "doc_id", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
        F.coalesce("n_declarations", F.lit(0)).cast("long").alias("n_declarations"), "least_chance")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence declarations of every document."""
    return scan_licences(read_table(spark, data_dir, "documents"))
