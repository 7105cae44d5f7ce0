"""Text templates of common public licenses for the license scanner, labeled with their SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text template. A match must contain all ``key_words``, which distinguish it from similar licenses."""

    license: str
    key_words: str
    text: str


# The grants and conditions of permissive licenses, as officially published.
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
    or promote products derived from this software without specific prior written permission."""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
    compliance with the License. You may obtain a copy of the License at"""

# GNU license families as (identifier, title qualifier, versions).
GNU_LICENSES = (
    ("GPL", "", ("2", "3")),
    ("LGPL", "Lesser", ("2.1", "3")),
    ("AGPL", "Affero", ("3",)),
)
# Creative Commons license codes and the conditions they stand for.
CREATIVE_COMMONS_CODES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
CREATIVE_COMMONS_CONDITIONS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
}


def _gnu_templates() -> list[LicenseTemplate]:
    templates = []
    for family, qualifier, versions in GNU_LICENSES:
        title = f"GNU {qualifier} General Public License"
        for version in versions:
            spdx_id = f"{family}-{float(version)}"
            keywords = f"GNU {qualifier} {version}"
            header = f"under the terms of the {title} as published by the Free Software Foundation, either version"
            templates.append(
                LicenseTemplate(
                    spdx_id, keywords, f"licensed under the {title}, version {version}"
                )
            )
            templates.append(
                LicenseTemplate(spdx_id, keywords, f"{header} {version} of the License")
            )
    return templates


def _creative_commons_templates() -> list[LicenseTemplate]:
    templates = []
    for code in CREATIVE_COMMONS_CODES:
        conditions = "-".join(
            CREATIVE_COMMONS_CONDITIONS[part] for part in code.split("-")
        )
        for version in ("3.0", "4.0"):
            for title in (
                f"CC {code} {version}",
                f"Creative Commons {conditions} {version}",
            ):
                templates.append(
                    LicenseTemplate(f"CC-{code}-{version}", title, f"under {title}")
                )
    return templates


_NOTICE_TEMPLATES = [
    LicenseTemplate("MIT", "MIT license", "released under the MIT License"),
    LicenseTemplate("MIT", "sublicense", MIT_GRANT),
    LicenseTemplate("ISC", "fee provided", ISC_GRANT),
    LicenseTemplate("BSD-2-Clause", "retain", BSD_TWO_CLAUSES),
    LicenseTemplate("BSD-3-Clause", "endorse", f"{BSD_TWO_CLAUSES} {BSD_THIRD_CLAUSE}"),
    LicenseTemplate(
        "Apache-2.0", "Apache 2", "licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate("Apache-2.0", "Apache 2", APACHE_HEADER),
    LicenseTemplate(
        "MPL-2.0",
        "Mozilla 2",
        "subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "Unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("CC0-1.0", "CC0", "under CC0 1.0 Universal"),
    *_gnu_templates(),
    *_creative_commons_templates(),
]
_SPDX_TEMPLATES = [
    LicenseTemplate(name, f"SPDX {name}", f"SPDX-License-Identifier: {name}")
    for name in dict.fromkeys(notice.license for notice in _NOTICE_TEMPLATES)
]
LICENSE_TEMPLATES = (
    *_NOTICE_TEMPLATES,
    *_SPDX_TEMPLATES,
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved"
    ),
)
