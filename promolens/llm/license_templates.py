"""Notice and grant templates for detecting common licenses, labelled by SPDX identifier."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license's reference text and the keywords that every match must contain."""

    license: str
    key_words: str
    text: str


# Creative Commons license elements and their standard combinations.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# SPDX identifier, variant (the word before "General Public License"), and version.
_GNU_LICENSES = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""
_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright
    notice and this permission notice shall be included in all copies or substantial portions of
    the Software."""
_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies."""


def _gnu_templates(
    spdx_id: str, variant: str, version: str
) -> tuple[Template, Template]:
    title = f"GNU {variant} General Public License"
    key_words = f"GNU {variant} {version}"
    grant = f"""
        free software: you can redistribute it and/or modify it under the terms of the {title}
        as published by the Free Software Foundation, either version {version} of the License"""
    return (
        Template(spdx_id, key_words, f"Licensed under the {title}, version {version}"),
        Template(spdx_id, key_words, grant),
    )


def _creative_commons_templates(
    variant: str, version: str
) -> tuple[Template, Template]:
    terms = " ".join(_CC_TERMS[term] for term in variant.split("-"))
    short_name = f"CC {variant} {version}"
    full_name = f"Creative Commons {terms} {version}"
    return (
        Template(f"CC-{variant}-{version}", short_name, f"Licensed under {short_name}"),
        Template(f"CC-{variant}-{version}", full_name, f"Licensed under a {full_name}"),
    )


TEMPLATES = (
    Template(
        "Apache-2.0",
        "Apache License 2",
        "Licensed under the Apache License, Version 2.0",
    ),
    Template("BSD-2-Clause", "redistributions binary", _BSD_CONDITIONS),
    Template(
        "BSD-3-Clause", "redistributions endorse", _BSD_CONDITIONS + _BSD_ENDORSEMENT
    ),
    Template("CC0-1.0", "CC0", "CC0 1.0 Universal"),
    Template("ISC", "permission fee", _ISC_GRANT),
    Template(
        "LicenseRef-All-Rights-Reserved", "all rights reserved", "All rights reserved"
    ),
    Template("MIT", "MIT License", "Released under the MIT License"),
    Template("MIT", "permission sublicense", _MIT_GRANT),
    Template(
        "MPL-2.0",
        "Mozilla 2",
        "subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template(
        "Unlicense",
        "unencumbered",
        "This is free and unencumbered software released into the public domain",
    ),
    *(
        template
        for license_spec in _GNU_LICENSES
        for template in _gnu_templates(*license_spec)
    ),
    *(
        template
        for variant in _CC_KINDS
        for version in ("3.0", "4.0")
        for template in _creative_commons_templates(variant, version)
    ),
)
