"""Wordings by which licences are recognised: phrases that stand as they are, and notices or texts that may vary."""

#: Phrase and its label.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Label and the wordings that stand for it: how files name the licence, then its notice or text.
TEMPLATES = {
    "mit": (
        "under the MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice shall be included in all copies or substantial portions of the Software.""",
    ),
    "apache-2.0": (
        "Apache License, Version 2.0",
        """Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
        an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    ),
    "gpl-2.0": (
        "GNU General Public License, version 2",
        """it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2
        of the License""",
    ),
    "gpl-3.0": (
        "GNU General Public License, version 3",
        """it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3
        of the License""",
    ),
    "lgpl": (
        "GNU Lesser General Public License",
    ),
    "agpl-3.0": (
        "GNU Affero General Public License",
    ),
    "bsd": (
        "under the BSD License",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met""",
    ),
    "isc": (
        "under the ISC License",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    "mpl-2.0": (
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License, version 2.0",
    ),
    "cc-by-4.0": (
        "licensed under CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "cc-by-sa-4.0": (
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "cc-by-nc-4.0": (
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}
