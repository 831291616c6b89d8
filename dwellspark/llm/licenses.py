"""Licences by the digest of their canonical text.

Case, punctuation, copyright lines and spellings that mean the same are
normalised, and the digest of the whole text is looked up among those of known
licences by a hash join. Notices such as "Licensed under the MIT License." are
looked up in the same way, each line as a text of its own. A digest is only made
where the canonical length equals that of a known text. Known texts are kept under each usual heading and under none, with
and without what follows their terms. The full Creative Commons texts aren't
among them; those licences are found by their notices only.
"""

from __future__ import annotations

import re
from importlib import resources
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellspark.sources.storage import write_table

#: Spellings that count as equal, as in the guidelines for matching licence texts.
EQUIVALENT = {
    "licence": "license", "sub license": "sublicense", "copyright owner": "copyright holder", "favour": "favor",
    "acknowledgement": "acknowledgment", "authorisation": "authorization", "authorised": "authorized",
    "organisation": "organization", "non commercial": "noncommercial", "whilst": "while", "wilful": "willful", "https": "http",
}
#: Names of licences as notices write them.
NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0", "Apache-2.0"),
    "MIT": ("the MIT License", "MIT"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "BSD-3-Clause"),
    "GPL-2.0": ("the GNU General Public License, version 2", "GPL-2.0"),
    "GPL-3.0": ("the GNU General Public License, version 3", "GPL-3.0"),
    "MPL-2.0": ("the Mozilla Public License, Version 2.0", "MPL-2.0"),
    "CC-BY-4.0": ("CC BY 4.0", "the Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "the Creative Commons Attribution-NonCommercial 4.0 International License"),
}
NOTICES = ("Licensed under {}", "Released under {}", "This work is licensed under {}", "Distributed under {}",
           "This software is licensed under {}", "SPDX-License-Identifier: {}")
#: Usual headings besides the one in the stored text.
HEADINGS = {
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD License", "0BSD"),
    "BSD-2-Clause": ("The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License", "BSD License",
                     "The BSD License"),
    "BSD-3-Clause": ("The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License",
                     "Modified BSD License", "BSD License", "The BSD License"),
    "ISC": ("The ISC License", "ISC License (ISC)", "The ISC License (ISC)", "ISC"),
    "MIT": ("The MIT License", "MIT License (MIT)", "The MIT License (MIT)", "MIT"),
    "Zlib": ("The zlib License", "zlib/libpng License", "The zlib/libpng License", "The zlib/libpng License (Zlib)"),
}
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"
#: The Free Software Foundation's address in its licences, and those of other printings.
_ADDRESS = r"51\s+Franklin\s+Street,\s+Fifth\s+Floor,\s+Boston,\s+MA\s+02110-1301,?\s+USA"
ADDRESSES = ("51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
             "675 Mass Ave, Cambridge, MA 02139, USA", "<https://fsf.org/>", "")
_COPYRIGHT_LINE = (r"(?m)^[^\p{L}\n]*(?:copyright[^\p{L}\n]*(?:\(c\)|©|\d{4}|<year>|yyyy)|\(c\)\s*\d{4}|©"
                   r"|all rights reserved[^\p{L}\n]*$)[^\n]*$")


def canonical(text: Column) -> Column:
    """Lines of words in lower case, one space between words; copyright lines are left out."""
    out = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, "")
    out = F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")
    for spelling, usual in EQUIVALENT.items():
        out = F.replace(out, F.lit(spelling), F.lit(usual))
    return out


def _one_line(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"[ \n]+", " "))


def _versions(name: str, text: str) -> set[str]:
    """A stored text, whose first paragraph is its heading, in all forms in which it is usually copied."""
    heading, body = text.strip().split("\n\n", 1)
    terms, end, _ = body.partition(_END_OF_TERMS)
    bodies = {body, terms, terms + end}
    bodies |= {re.sub(_ADDRESS, address, b) for b in bodies for address in ADDRESSES}
    if name in HEADINGS:
        # Short licences are also copied with bullets instead of numbers.
        bodies |= {re.sub(r"(?m)^\s*\d\.", "", b) for b in bodies}
    return {f"{h}\n\n{b}" for h in (heading, "", *HEADINGS.get(name, ())) for b in bodies}


def known_licenses(spark: SparkSession) -> DataFrame:
    """Digests of all known texts and notices: license, digest, size (canonical length)."""
    folder = resources.files("dwellspark.llm") / "license_texts"
    stored = [(re.sub(r"(\.[a-z]+)+$", "", f.name), f.read_text(encoding="utf-8")) for f in folder.iterdir()]
    texts = [(name, version) for name, text in stored for version in _versions(name, text)]
    notices = [(i, form.format(name)) for i, names in NAMES.items() for name, form in product(names, NOTICES)]
    whole = _one_line(canonical(F.col("text")))
    return (
        spark.createDataFrame(sorted(texts + notices), "license string, text string")
        .select("license", F.sha2(whole, 256).alias("digest"), F.length(whole).alias("size"))
        .groupBy("digest", "size").agg(F.min("license").alias("license"))
    )


def find_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Licence of every document, one row per row of ``docs``.

    Returns doc_id, license (the known licence that the whole text is, else
    null) and notices (sorted licences that single lines of the text name).
    Null and blank texts have neither. Other columns are ignored.
    """
    known = write_table(known_licenses(docs.sparkSession))
    sizes = [row["size"] for row in known.select("size").distinct().collect()]

    def digest(words: Column) -> Column:
        return F.when(F.length(words).isin(sizes), F.sha2(words, 256))

    lines = F.transform(F.split("canonical", "\n"), lambda line: digest(F.trim(line)))
    rows = write_table(
        docs.select("doc_id", canonical(F.coalesce(F.col(text), F.lit(""))).alias("canonical"))
        .select("doc_id", F.monotonically_increasing_id().alias("row"), digest(_one_line(F.col("canonical"))).alias("whole"),
                F.array_distinct(F.array_compact(lines)).alias("lines"))
    )
    by_line = rows.select("row", F.explode("lines").alias("digest")).join(known, "digest")
    notices = by_line.groupBy("row").agg(F.array_sort(F.collect_set("license")).alias("notices"))
    return (
        rows.join(known.select(F.col("digest").alias("whole"), "license"), "whole", "left").join(notices, "row", "left")
        .select("doc_id", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
    )
