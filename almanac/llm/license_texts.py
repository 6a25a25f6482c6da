"""Licence texts and notices, as their publishers word them, with the phrases each must contain.

Long licences are known by their titles and by the notice that they ask authors to put in each file.
"""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A licence text, and the phrases of it that a document must hold, in the text's order."""

    label: str
    text: str
    keys: tuple[str, ...]


#: The phrases that name the three most common licences outright.
NAMED_LICENSES = (
    Template("mit", "released under the mit license", ("mit license",)),
    Template("apache", "licensed under the apache license version 2 0", ("apache license",)),
    Template("gpl", "licensed under the gnu general public license version 3", ("general public license",)),
)

#: Short names of licences in ``SPDX-License-Identifier`` tags, by label.
SPDX_NAMES = {
    "agpl": ("AGPL-3.0",),
    "apache": ("Apache-2.0",),
    "boost": ("BSL-1.0",),
    "bsd": ("BSD-2-Clause", "BSD-3-Clause"),
    "cc-by": ("CC-BY-4.0",),
    "cc-by-sa": ("CC-BY-SA-4.0",),
    "cc0": ("CC0-1.0",),
    "epl": ("EPL-2.0",),
    "gpl": ("GPL-2.0", "GPL-3.0"),
    "isc": ("ISC",),
    "lgpl": ("LGPL-2.1", "LGPL-3.0"),
    "mit": ("MIT",),
    "mpl": ("MPL-2.0",),
    "unlicense": ("Unlicense",),
    "zlib": ("Zlib",),
}

MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC_TEXT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

BSD_TEXT = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

BOOST_TEXT = """
Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute,
and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the
Software is furnished to do so, all subject to the following:
"""

ZLIB_TEXT = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.

3. This notice may not be removed or altered from any source distribution.
"""

UNLICENSE_TEXT = """
This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

CC0_NOTICE = """
To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this
software to the public domain worldwide. This software is distributed without any warranty.
"""

CC0_WAIVER = """
To the extent possible under law, the person who associated CC0 with this work has waived all copyright and related or
neighboring rights to this work.
"""

#: Other licences, texts that grant a licence without naming it, and tags.
OTHER_LICENSES = (
    Template("mit", MIT_TEXT, ("permission is hereby granted free of charge to any person obtaining a copy of this software",)),
    Template("isc", ISC_TEXT, ("distribute this software for any purpose with or without fee is hereby granted", "appear in all copies")),
    Template("isc", "released under the isc license", ("isc license",)),
    Template("bsd", BSD_TEXT, ("redistribution and use in source and binary forms", "must retain the above copyright notice")),
    Template("bsd", "released under the bsd license", ("bsd license",)),
    Template("boost", BOOST_TEXT, ("to any person or organization obtaining a copy of the software", "to prepare derivative works of the software")),
    Template("boost", "distributed under the boost software license version 1 0", ("boost software license",)),
    Template("zlib", ZLIB_TEXT, ("without any express or implied warranty", "altered source versions must be plainly marked as such")),
    Template("zlib", "released under the zlib license", ("zlib license",)),
    Template("unlicense", UNLICENSE_TEXT, ("free and unencumbered software released into the public domain",)),
    Template("cc0", CC0_NOTICE, ("have dedicated all copyright and related and neighboring rights",)),
    Template("cc0", CC0_WAIVER, ("has waived all copyright and related or neighboring rights",)),
    Template("cc0", "creative commons legal code cc0 1 0 universal", ("cc0 1 0 universal",)),
    Template("agpl", "licensed under the gnu affero general public license version 3", ("affero general public license",)),
    Template("lgpl", "licensed under the gnu lesser general public license version 3", ("lesser general public license",)),
    Template("mpl", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    Template("epl", "made available under the terms of the eclipse public license v 2 0", ("eclipse public license",)),
    Template("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    Template("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    Template("cc-by", "licensed under cc by 4 0", ("cc by 4 0",)),
    Template("cc", "licensed under a creative commons attribution 4 0 international license", ("creative commons attribution",)),
    *(
        Template(label, f"SPDX-License-Identifier: {name}", (f"SPDX-License-Identifier: {name}",))
        for label, names in SPDX_NAMES.items()
        for name in names
    ),
)
