"""Default phrases and templates for licence detection."""

# (phrase, label) pairs. A phrase identifies a licence wherever its words appear consecutively.
LICENSE_PHRASES = (
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
)

# (label, template) pairs: standard notices and excerpts from common licences.
# Labels with the same prefix before the first hyphen are variants of the same licence.
LICENSE_TEMPLATES = (
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("bsd", "SPDX-License-Identifier: BSD Clause"),
    ("bsd", "under the BSD License"),
    ("cc-by", "Creative Commons Attribution License"),
    ("cc-by", "Licensed under CC BY"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial License"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-NoDerivatives License"),
    ("cc-by-nc-nd", "Licensed under CC BY-NC-ND"),
    ("cc-by-nc-sa", "Creative Commons Attribution-NonCommercial-ShareAlike License"),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives License"),
    ("cc-by-nd", "Licensed under CC BY-ND"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike License"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-zero", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl", "under the GNU General Public License"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    ("gpl-affero", "under the GNU Affero General Public License"),
    ("gpl-affero", "SPDX-License-Identifier: AGPL"),
    ("gpl-lesser", "under the GNU Lesser General Public License"),
    ("gpl-lesser", "SPDX-License-Identifier: LGPL"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("mit", "under the MIT License"),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    ("mpl", "under the Mozilla Public License"),
    ("proprietary", "All rights reserved"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
