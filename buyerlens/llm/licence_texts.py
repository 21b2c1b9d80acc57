"""What licences say: a label, phrases that must be there word for word (divided by ;), and the text around them.

A licence that is usually quoted whole has an entry for each of its paragraphs that tells it
apart. Capitals, punctuation and line breaks do not matter.
"""

_NOTICE = ("This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
           "the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
_GNU = {
    "gpl-2.0": ("GNU General Public License", "2"), "gpl-3.0": ("GNU General Public License", "3"),
    "lgpl-2.0": ("GNU Library General Public License", "2"), "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "3"), "agpl-3.0": ("GNU Affero General Public License", "3"),
}

# Identifiers as they stand behind "SPDX-License-Identifier:", and their labels.
_SPDX = {
    "MIT": "mit", "ISC": "isc", "Apache-2.0": "apache-2.0", "BSD-2-Clause": "bsd", "BSD-3-Clause": "bsd", "MPL-2.0": "mpl-2.0",
    "GPL-2.0": "gpl-2.0", "GPL-3.0": "gpl-3.0", "LGPL-2.1": "lgpl-2.1", "LGPL-3.0": "lgpl-3.0", "AGPL-3.0": "agpl-3.0",
    "CC-BY-4.0": "cc-by-4.0", "CC-BY-SA-4.0": "cc-by-sa-4.0", "CC-BY-NC-4.0": "cc-by-nc-4.0", "CC0-1.0": "cc0", "Unlicense": "unlicense",
}

PARAGRAPHS = (
    ("mit", "permission is hereby granted free of charge",
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
     "\"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
     "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to "
     "the following conditions:"),
    ("bsd", "redistribution and use in source and binary forms",
     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are "
     "met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."),
    ("isc", "permission to use copy modify",
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
     "above copyright notice and this permission notice appear in all copies."),
    ("apache-2.0", "apache license version 2 0",
     "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may "
     "obtain a copy of the License at"),
    ("mpl-2.0", "mozilla public license v 2 0",
     "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
     "file, You can obtain one at"),
    ("unlicense", "free and unencumbered software released into the public domain",
     "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or "
     "distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
    *((label, f"{name}; either version {version} of the license", _NOTICE.format(name=name, version=version)) for label, (name, version) in _GNU.items()),
)

# Short statements, in which the name of the licence is most of the text.
STATEMENTS = (
    ("mit", "mit license", "released under the MIT license"),
    ("apache-2.0", "apache license version 2 0", "licensed under the Apache License, Version 2.0"),
    ("lgpl", "gnu lesser general public license", "GNU Lesser General Public License"),
    ("lgpl", "gnu library general public license", "GNU Library General Public License"),
    ("agpl", "gnu affero general public license", "GNU Affero General Public License"),
    ("gpl-2.0", "gnu general public license version 2", "licensed under the GNU General Public License version 2"),
    ("gpl-3.0", "gnu general public license version 3", "licensed under the GNU General Public License version 3"),
    ("cc-by-nc-4.0", "cc by nc 4 0", "licensed under CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "cc by sa 4 0", "licensed under CC BY-SA 4.0"),
    *((label, f"identifier {name}", f"SPDX-License-Identifier: {name}") for name, label in _SPDX.items()),
)
