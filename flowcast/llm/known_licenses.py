"""Built-in reference licences for licence scanning.

Full texts and standard headers are loaded from ``licenses/<SPDX id>[_<variant>].txt`` and included both with
and without their title. One-line notices are generated from each licence's names.
"""

import re
from collections.abc import Iterator
from importlib import resources
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Maps each licence family's SPDX id prefix to its versions and the aliases used in notices.
LICENSE_FAMILIES = {
    "0BSD": ((), ("BSD Zero Clause", "Zero-Clause BSD")),
    "AGPL": (("3.0",), ("GNU AGPL", "GNU Affero General Public")),
    "Apache": (("1.1", "2.0"), ("Apache Software",)),
    "BSD-2-Clause": ((), ("2-Clause BSD", "Simplified BSD")),
    "BSD-3-Clause": ((), ("3-Clause BSD", "New BSD", "Modified BSD")),
    "CC-BY": (("3.0", "4.0"), ("Creative Commons Attribution",)),
    "CC-BY-NC": (("3.0", "4.0"), ("Creative Commons Attribution-NonCommercial",)),
    "CC-BY-NC-ND": (
        ("3.0", "4.0"),
        ("Creative Commons Attribution-NonCommercial-NoDerivatives",),
    ),
    "CC-BY-NC-SA": (
        ("3.0", "4.0"),
        ("Creative Commons Attribution-NonCommercial-ShareAlike",),
    ),
    "CC-BY-ND": (("3.0", "4.0"), ("Creative Commons Attribution-NoDerivatives",)),
    "CC-BY-SA": (("3.0", "4.0"), ("Creative Commons Attribution-ShareAlike",)),
    "CC0": (("1.0",), ("Creative Commons Zero",)),
    "GPL": (("2.0", "3.0"), ("GNU GPL", "GNU General Public")),
    "ISC": ((), ()),
    "LGPL": (("2.1", "3.0"), ("GNU LGPL", "GNU Lesser General Public")),
    "MIT": ((), ("Expat",)),
    "MPL": (("1.1", "2.0"), ("Mozilla Public",)),
    "Unlicense": ((), ()),
    "Zlib": ((), ()),
}

# Licence families that require at most attribution.
PERMISSIVE_FAMILIES = {
    "0BSD",
    "Apache",
    "BSD-2-Clause",
    "BSD-3-Clause",
    "CC-BY",
    "CC0",
    "ISC",
    "MIT",
    "Unlicense",
    "Zlib",
}


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return ``license_id``, ``permissive`` and ``text`` for every built-in licence text and notice variant."""
    files = list(resources.files(__package__).joinpath("licenses").iterdir())
    rows = []
    for family, (versions, aliases) in LICENSE_FAMILIES.items():
        for version in versions or [""]:
            license_id = f"{family}-{version}".rstrip("-")
            full_texts = [
                file.read_text()
                for file in files
                if re.split(r"_|\.txt", file.name)[0] == license_id
            ]
            untitled_texts = [
                re.sub(r"\A.* License\n\n", "", text) for text in full_texts
            ]
            texts = [
                *full_texts,
                *untitled_texts,
                *_generate_notices(license_id, (family, *aliases), version),
            ]
            rows += [
                {
                    "license_id": license_id,
                    "permissive": family in PERMISSIVE_FAMILIES,
                    "text": text,
                }
                for text in texts
            ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _generate_notices(
    license_id: str, names: tuple[str, ...], version: str
) -> Iterator[str]:
    for scope in ("", "-only", "-or-later") if "GPL" in license_id else ("",):
        yield f"SPDX-License-Identifier: {license_id}{scope}"
    if license_id.startswith("CC"):
        suffixes = {version, f"{version} License", f"{version} International License"}
    elif version:
        version_numbers = (version, version.removesuffix(".0"))
        suffixes = {
            version,
            f"License {version}",
            *(f"License, version {number}" for number in version_numbers),
        }
    else:
        suffixes = {"", "License"}
    for name, suffix in product(names, sorted(suffixes)):
        yield f"Licensed under {name} {suffix}"
