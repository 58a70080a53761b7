"""Templates for license detection: short phrases, and the standard notices published by the license stewards."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct


class Template(NamedTuple):
    """A passage matches ``label`` if its score, 1 - word edit distance / words in ``text``, reaches ``min_score``."""

    name: str
    label: str
    text: str
    min_score: float = 0.8


def phrase_template(text: str, label: str) -> Template:
    """Create an exact-match template that uses its text as its name."""
    return Template(text, label, text, min_score=1.0)


def create_templates_df(
    spark: SparkSession, templates: Iterable[Template]
) -> DataFrame:
    rows = [
        struct(*[lit(value).alias(name) for name, value in template._asdict().items()])
        for template in templates
    ]
    return spark.range(0, 1, 1, 1).select(inline(array(*rows)))


COMMON_PHRASES = (
    phrase_template("under the mit license", "mit"),
    phrase_template("apache license version 2", "apache-2"),
    phrase_template("cc by nc", "cc-by-nc"),
)

ADDITIONAL_PHRASES = (
    phrase_template("all rights reserved", "all-rights-reserved"),
    phrase_template("cc by 4.0", "cc-by"),
    phrase_template("cc by nd", "cc-by-nd"),
    phrase_template("cc by sa", "cc-by-sa"),
    phrase_template("cc0 1.0", "cc0"),
    phrase_template("creative commons attribution 4.0", "cc-by"),
    phrase_template("creative commons attribution noderivatives", "cc-by-nd"),
    phrase_template("creative commons attribution noncommercial", "cc-by-nc"),
    phrase_template("creative commons attribution sharealike", "cc-by-sa"),
    phrase_template("gnu affero general public license", "agpl"),
    phrase_template("gnu free documentation license", "gfdl"),
    phrase_template("gnu general public license version 2", "gpl-2"),
    phrase_template("gnu general public license version 3", "gpl-3"),
    phrase_template("gnu lesser general public license", "lgpl"),
    phrase_template("mozilla public license version 2", "mpl-2"),
    phrase_template("spdx license identifier apache 2.0", "apache-2"),
    phrase_template("spdx license identifier bsd 2 clause", "bsd-2-clause"),
    phrase_template("spdx license identifier bsd 3 clause", "bsd-3-clause"),
    phrase_template("spdx license identifier gpl 2.0", "gpl-2"),
    phrase_template("spdx license identifier gpl 3.0", "gpl-3"),
    phrase_template("spdx license identifier mit", "mit"),
)

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

GPL_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""

MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at"""

UNLICENSE_GRANT = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means."""

NOTICE_TEMPLATES = (
    Template("AGPL notice", "agpl", GPL_NOTICE.format(3).replace("GNU", "GNU Affero")),
    Template("Apache notice", "apache-2", APACHE_NOTICE),
    Template("BSD, two clauses", "bsd-2-clause", BSD_TWO_CLAUSES),
    Template(
        "BSD, three clauses", "bsd-3-clause", f"{BSD_TWO_CLAUSES} {BSD_THIRD_CLAUSE}"
    ),
    Template("GPL 2 notice", "gpl-2", GPL_NOTICE.format(2)),
    Template("GPL 3 notice", "gpl-3", GPL_NOTICE.format(3)),
    Template("ISC grant", "isc", ISC_GRANT),
    Template(
        "LGPL 2.1 notice", "lgpl", GPL_NOTICE.format(2.1).replace("GNU", "GNU Lesser")
    ),
    Template(
        "LGPL 3 notice", "lgpl", GPL_NOTICE.format(3).replace("GNU", "GNU Lesser")
    ),
    Template("MIT grant", "mit", MIT_GRANT),
    Template("MPL notice", "mpl-2", MPL_NOTICE),
    Template("Unlicense grant", "unlicense", UNLICENSE_GRANT),
)

KNOWN_LICENSES = (*COMMON_PHRASES, *ADDITIONAL_PHRASES, *NOTICE_TEMPLATES)
