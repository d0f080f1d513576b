"""License notice templates used for license detection."""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A phrase that identifies a license.

    ``whole`` requires every shingle to match. Use it for names where changing one word, such as the version, would
    identify a different license.
    """

    license: str
    text: str
    whole: bool = False


# The Creative Commons attribution licenses, their versions in common use, and the names of their conditions.
_CC_LICENSES = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivs",
    "SA": "ShareAlike",
}


def _creative_commons_templates() -> Iterator[LicenseTemplate]:
    """Yield templates for each license's short and full names. Version 4.0 uses "NoDerivatives" for "NoDerivs"."""
    for code, version in product(_CC_LICENSES, _CC_VERSIONS):
        condition_names = (
            _CC_CONDITIONS | {"ND": "NoDerivatives"}
            if version == "4.0"
            else _CC_CONDITIONS
        )
        conditions = "-".join(
            condition_names[condition] for condition in code.split("-")
        )
        yield LicenseTemplate(
            f"CC-{code}-{version}", f"CC {code} {version}", whole=True
        )
        yield LicenseTemplate(
            f"CC-{code}-{version}",
            f"Creative Commons {conditions} {version}",
            whole=True,
        )


# Standard names and opening sentences of common public licenses, labeled by SPDX id where the text identifies one.
COMMON_TEMPLATES = (
    LicenseTemplate(
        "AGPL-3.0", "GNU Affero General Public License, version 3", whole=True
    ),
    LicenseTemplate("All-rights-reserved", "All rights reserved"),
    LicenseTemplate("Apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate(
        "Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    LicenseTemplate(
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate("BSD-2-Clause", "BSD 2-Clause License"),
    LicenseTemplate("BSD-3-Clause", "BSD 3-Clause License"),
    *_creative_commons_templates(),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal"),
    LicenseTemplate(
        "GPL",
        "is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    LicenseTemplate("GPL-2.0", "GNU General Public License, version 2"),
    LicenseTemplate("GPL-3.0", "GNU General Public License, version 3"),
    LicenseTemplate(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate("LGPL", "GNU Lesser General Public License"),
    LicenseTemplate("MIT", "under the MIT License"),
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate("MPL-2.0", "Mozilla Public License, v. 2.0"),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
