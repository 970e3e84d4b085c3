"""Text templates for license detection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license notice for fuzzy matching. The ``key_phrases`` (by default, the whole text) must match exactly."""

    label: str
    text: str
    key_phrases: Sequence[str] = ()


# Short phrases that identify a license family.
BASE_PHRASES = (
    LicenseTemplate("cc-by", "cc by"),
    LicenseTemplate("gpl", "general public license"),
    LicenseTemplate("reserved", "all rights reserved"),
)

# Opening text of the standard notices for common public licenses, plus their usual short forms.
NOTICES = (
    LicenseTemplate(
        "agpl",
        "under the terms of the GNU Affero General Public License",
        ["affero general public license"],
    ),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ["apache license", "2.0"],
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ["redistribution and use", "binary forms"],
    ),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate(
        "gpl-2.0",
        "GNU General Public License, version 2",
        ["gnu general public license", "version 2"],
    ),
    LicenseTemplate(
        "gpl-2.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License",
        ["gnu general public license", "version 2"],
    ),
    LicenseTemplate(
        "gpl-3.0",
        "GNU General Public License, version 3",
        ["gnu general public license", "version 3"],
    ),
    LicenseTemplate(
        "gpl-3.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License",
        ["gnu general public license", "version 3"],
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ["with or without fee", "hereby granted"],
    ),
    LicenseTemplate(
        "lgpl",
        "under the terms of the GNU Lesser General Public License",
        ["lesser general public license"],
    ),
    LicenseTemplate("mit", "under the MIT License", ["mit license"]),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
        ["permission is hereby granted", "free of charge"],
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ["mozilla public license", "2.0"],
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ["unencumbered software", "public domain"],
    ),
)
