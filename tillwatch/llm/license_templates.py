"""Default license notice templates for `scan_licenses`, named by SPDX identifier where one exists."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One wording of a license notice.

    Similar licenses share a `family`, within which a notice is attributed to the best match.
    """

    license: str
    family: str
    text: str


# Standard license headers, as recommended by their publishers.
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software"""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met"""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the {name} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""

_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-NC", "BY-ND", "BY-SA", "BY-NC-ND", "BY-NC-SA")

DEFAULT_TEMPLATES = (
    LicenseTemplate("All-Rights-Reserved", "reserved", "All rights reserved"),
    LicenseTemplate("Apache-2.0", "Apache", "Apache License, Version 2.0"),
    LicenseTemplate("Apache-2.0", "Apache", _APACHE_HEADER),
    LicenseTemplate("BSD", "BSD", "the BSD License"),
    LicenseTemplate("BSD", "BSD", _BSD_GRANT),
    LicenseTemplate("CC0-1.0", "CC", "CC0 1.0"),
    LicenseTemplate("ISC", "ISC", _ISC_GRANT),
    LicenseTemplate("MIT", "MIT", "the MIT License"),
    LicenseTemplate("MIT", "MIT", _MIT_GRANT),
    LicenseTemplate("MPL-2.0", "MPL", "Mozilla Public License, Version 2.0"),
    LicenseTemplate("MPL-2.0", "MPL", _MPL_HEADER),
    LicenseTemplate(
        "Unlicense",
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        LicenseTemplate(spdx_id, "GNU", template.format(name=name, version=version))
        for spdx_id, name, version in _GNU_LICENSES
        for template in ("{name}, version {version}", _GNU_HEADER)
    ),
    *(
        LicenseTemplate(f"CC-{terms}-{version}", "CC", f"{name} {version}")
        for terms in _CC_LICENSES
        for version in ("3.0", "4.0")
        for name in (
            f"CC {terms}",
            f"Creative Commons {'-'.join(map(_CC_TERMS.get, terms.split('-')))}",
        )
    ),
)
