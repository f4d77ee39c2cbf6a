"""Text templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """License text to match. Spans must score at least `min_score`; 1 requires the exact words."""

    label: str
    text: str
    min_score: float = 1.0


# Names of the three most common licenses.
BASE_PHRASES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("gpl", "General Public License"),
)

# Names and abbreviations of other licenses.
OTHER_PHRASES = (
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("bsd", "BSD 2-Clause"),
    LicenseTemplate("bsd", "BSD 3-Clause"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0", "CC0 1.0"),
)

# Opening sentences of standard notices, fuzzy-matched as they are often edited or partly quoted.
NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
        0.7,
    ),
    LicenseTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
        0.7,
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        0.7,
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        0.7,
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
        0.7,
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
        "a copy of the MPL was not distributed with this file, You can obtain one at",
        0.7,
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        0.8,
    ),
)

TEMPLATES = BASE_PHRASES + OTHER_PHRASES + NOTICES
