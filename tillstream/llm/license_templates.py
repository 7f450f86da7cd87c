"""Notice templates and phrases used to detect common licenses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license notice. Notices are similar, so a match also requires all ``naming_words``."""

    label: str
    naming_words: str
    text: str


# Maps phrases to license labels. A phrase matches wherever its words appear consecutively.
LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Standard one-line notices, and the opening words of the full license texts.
LICENSE_TEMPLATES = (
    LicenseTemplate(
        "agpl-3.0", "affero 3", "GNU Affero General Public License, version 3"
    ),
    LicenseTemplate(
        "apache-2.0", "apache 2", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate(
        "bsd",
        "redistribution binary",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "cc-by", "commons attribution", "under a Creative Commons Attribution License"
    ),
    LicenseTemplate("cc-by-nc", "cc nc", "Licensed under CC BY-NC 4.0"),
    LicenseTemplate(
        "cc-by-nc",
        "noncommercial",
        "Creative Commons Attribution-NonCommercial License",
    ),
    LicenseTemplate(
        "cc-by-nd",
        "noderivatives",
        "Creative Commons Attribution-NoDerivatives License",
    ),
    LicenseTemplate("cc-by-sa", "cc sa", "Licensed under CC BY-SA 4.0"),
    LicenseTemplate(
        "cc-by-sa", "sharealike", "Creative Commons Attribution-ShareAlike License"
    ),
    LicenseTemplate("cc0", "cc0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate(
        "gpl-2.0", "gnu 2", "under the GNU General Public License, version 2"
    ),
    LicenseTemplate(
        "gpl-3.0", "gnu 3", "under the GNU General Public License, version 3"
    ),
    LicenseTemplate(
        "isc",
        "permission fee",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate("lgpl", "lesser", "under the GNU Lesser General Public License"),
    LicenseTemplate("mit", "mit license", "Released under the MIT License"),
    LicenseTemplate(
        "mit",
        "permission charge",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "mozilla 2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate("reserved", "rights reserved", "Copyright. All rights reserved"),
    LicenseTemplate(
        "unlicense",
        "unencumbered",
        "This is free and unencumbered software released into the public domain",
    ),
)
