"""Recognise licence texts by the digest of their canonical form.

A text and every line of it are brought to a canonical form, in which case,
punctuation, spacing, copyright lines and equivalent spellings no longer
differ, and their digests are joined with those of known licences.  A text
matches only as a whole: a licence with an added clause is not the licence.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstats.llm.storing import stored

# One-line notices by which a text states its licence, under the licence's
# SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0",
                   "Released under the Apache License, Version 2.0."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause",
                     "Released under the BSD 3-Clause License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "SPDX-License-Identifier: CC-BY-4.0",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "SPDX-License-Identifier: CC-BY-NC-4.0",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "SPDX-License-Identifier: CC-BY-SA-4.0",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC0-1.0": ["Released under CC0 1.0.", "SPDX-License-Identifier: CC0-1.0"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "Licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-only"],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT"],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}

# The licences in the folder ``licences``, and titles that their texts go by
# beside the one in the file.
TEXTS = {
    "apache-2.0": ("Apache-2.0", ["Apache License Version 2.0, January 2004", "Apache License Version 2.0", "Apache License"]),
    "bsd-2-clause": ("BSD-2-Clause", ["The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License",
                                      "The Simplified BSD License", "FreeBSD License", "BSD License"]),
    "bsd-3-clause": ("BSD-3-Clause", ["The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License",
                                      "The New BSD License", "Modified BSD License", "Revised BSD License", "BSD License"]),
    "cc0-1.0": ("CC0-1.0", ["CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal"]),
    "gfdl-1.2": ("GFDL-1.2", []),
    "gfdl-1.3": ("GFDL-1.3", []),
    "gpl-1.0": ("GPL-1.0", []),
    "gpl-2.0": ("GPL-2.0", []),
    "gpl-3.0": ("GPL-3.0", []),
    "isc": ("ISC", ["The ISC License", "ISC License (ISC)", "The ISC License (ISC)"]),
    "lgpl-2.0": ("LGPL-2.0", []),
    "lgpl-2.1": ("LGPL-2.1", []),
    "lgpl-3.0": ("LGPL-3.0", []),
    "mit": ("MIT", ["The MIT License", "MIT License (MIT)", "The MIT License (MIT)"]),
    "mpl-1.1": ("MPL-1.1", []),
    "mpl-2.0": ("MPL-2.0", []),
    "unlicense": ("Unlicense", ["Unlicense"]),
}

# The Free Software Foundation's address, which differs between copies.
ADDRESS = re.compile(r"51 Franklin St(reet)?,\s+Fifth\s+Floor,\s+Boston,\s+MA\s+02110-1301,?\s+USA")
ADDRESSES = ["51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
             "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA",
             "675 Mass Ave, Cambridge, MA 02139, USA"]
LAST_TERMS = re.compile(r"END OF TERMS AND CONDITIONS")

# Lower-case patterns and what replaces them, applied in this order.
EQUIVALENTS = [
    # A line that only says who holds the copyright, and since when, and one after
    # it that reserves all rights.  Line ends stay.
    (r"(?m)^[^\p{L}\p{N}\n]*(?:copyright\b[^\p{L}\p{N}\n]*(?:\(c\)|©|\d{4}|<year>)|(?:\(c\)|©)[^\p{L}\n]*\d{4}).*$"
     r"(?:((?:\r?\n[^\p{L}\p{N}\n]*){1,2})all rights reserved[^\p{L}\p{N}\n]*$)?", "$1"),
    # Punctuation and spacing, except line ends.
    (r"[^\p{L}\p{N}\n]+", " "),
    # British and American spelling, two names for the holder of the rights.
    (r"\b(licen|offen|practi|defen)c(e|es|ed|ing)\b", "$1s$2"),
    (r"(?<=\p{L}{3})is(e|es|ed|ing|ation|ations)\b", "iz$1"),
    (r"\bhttps\b", "http"),
    (r"\b(fav|hon|lab|col)our", "$1or"),
    (r"\bcopyright owner", "copyright holder"),
    (r"\b(sub|non) (licens|commercial|infring)", "$1$2"),
]


def canonical(text: Column | str) -> Column:
    """The canonical form of a text, with its line ends; null if it is missing."""
    out = F.lower(text)
    for pattern, replacement in EQUIVALENTS:
        out = F.regexp_replace(out, pattern, replacement)
    return out


def words_digest(canonical_text: Column) -> Column:
    """The digest of a canonical text's words, or null where it has none."""
    words = F.trim(F.regexp_replace(canonical_text, r"\s+", " "))
    return F.when(words != "", F.sha2(words, 256))


def usual_forms(text: str, titles: list[str]) -> set[str]:
    """A licence text, which begins with its title, as it is found in the wild: with
    other ``titles`` or none, without the appendix on how to apply it, and with
    earlier addresses."""
    title, body = re.split(r"\n\s*\n", text.strip(), maxsplit=1)
    end = LAST_TERMS.search(body)
    bodies = [body, *([body[:end.end()], body[:end.start()]] if end else [])]
    forms = {f"{t}\n\n{b}" for t in [title, *titles, ""] for b in bodies}
    return forms | {ADDRESS.sub(address, form) for form in forms for address in ADDRESSES}


def known_licences(spark: SparkSession) -> DataFrame:
    """Licence texts and notices known to the library: license_id, text."""
    folder = Path(__file__).parent / "licences"
    texts = [(licence, form) for name, (licence, titles) in TEXTS.items()
             for form in sorted(usual_forms((folder / f"{name}.txt").read_text(), titles))]
    notices = [(licence, notice) for licence, lines in NOTICES.items() for notice in lines]
    return spark.createDataFrame(texts + notices, "license_id string, text string")


def find_licences(texts: DataFrame, key: str, text: str, known: DataFrame) -> DataFrame:
    """Where ``texts`` holds known licences, as a whole or as one line.

    Returns the key, ``line`` (from 1; 0 for the whole text) and license_id.  A
    one-line text is reported as a whole only.  Missing and empty texts hold
    none.  A text that equals two known licences gives a row for each; repeated
    rows are reported as often as they occur."""
    # Stored, so that Spark knows how few they are and need not shuffle the lines.
    digests = stored(known.select("license_id", words_digest(canonical("text")).alias("digest")).distinct()
                     .filter("digest is not null"), "licences")
    lines = F.split("canonical", "\n")
    whole = F.array(F.struct(F.lit(0).alias("line"), words_digest(F.col("canonical")).alias("digest")))
    each = F.when(F.size(lines) > 1, F.transform(lines, lambda x, i: F.struct((i + 1).alias("line"), words_digest(x).alias("digest"))))
    parts = (texts.select(F.col(key).alias("key"), canonical(text).alias("canonical"))
             .select("key", F.explode(F.concat(whole, F.coalesce(each, F.array().cast("array<struct<line:int,digest:string>>")))).alias("part"))
             .select("key", "part.line", "part.digest").filter("digest is not null"))
    return parts.join(digests, "digest").select(F.col("key").alias(key), "line", "license_id")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences and licence notices in the documents."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return find_licences(documents, "doc_id", "text", known_licences(spark))
