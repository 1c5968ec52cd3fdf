"""Default phrases and templates for licence detection, as (label, text) pairs."""

# Phrases that identify a licence when their words appear consecutively.
PHRASES = (
    ("mit", "under the MIT license"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)

# The names of common public licences and the key sentences of their standard notices.
TEMPLATES = (
    ("agpl-3", "GNU Affero General Public License, version 3"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache-2", "Apache License, Version 2.0"),
    (
        "apache-2",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License.",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("cc-by", "Creative Commons Attribution License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc0", "CC0 Public Domain Dedication"),
    ("gpl-2", "GNU General Public License, version 2"),
    ("gpl-3", "GNU General Public License, version 3"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    ("lgpl-2.1", "GNU Lesser General Public License, version 2.1"),
    ("lgpl-3", "GNU Lesser General Public License, version 3"),
    ("mit", "Licensed under the MIT License"),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
    ),
    ("mpl-2", "Mozilla Public License 2.0"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
