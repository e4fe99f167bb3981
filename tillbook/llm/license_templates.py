"""Phrase and notice templates used for license detection."""

import re
import string
from dataclasses import dataclass

# After ASCII lowercasing, a word is a sequence of digits, letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class Template:
    """A text template that identifies a license.

    Attributes:
        label: Label reported for a match.
        text: Text to match, ignoring case and punctuation.
        least_score: Minimum fraction of words that must match. 1 requires an exact match.
    """

    label: str
    text: str
    least_score: float = 1.0

    @property
    def words(self) -> list[str]:
        return re.findall(WORD_PATTERN, self.text.translate(ASCII_LOWER))


# Phrases that identify a license family but not a specific license.
FAMILY_PHRASES = (
    Template("cc-by", "CC BY"),
    Template("gpl", "General Public License"),
    Template("reserved", "All rights reserved"),
)

# Common short license names, labelled with their lowercase SPDX identifiers.
LICENSE_NAMES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    Template("bsd", "BSD 2-Clause"),
    Template("bsd", "BSD 3-Clause"),
    Template("cc-by-4.0", "CC BY 4.0"),
    Template("cc-by-4.0", "Creative Commons Attribution 4.0"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0-1.0", "CC0 1.0"),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mit", "the MIT License"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("mpl-2.0", "Mozilla Public License 2.0"),
)

# Opening text of each standard license notice. These are fuzzy-matched because notices are often
# reflowed, shortened or edited.
LICENSE_HEADERS = {
    "apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not
        use this file except in compliance with the License.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
    "gpl-notice": """This program is free software: you can redistribute it and/or modify it under
        the terms of the GNU General Public License as published by the Free Software Foundation""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose
        with or without fee is hereby granted""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction""",
    "mpl-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software""",
}

TEMPLATES = (
    *FAMILY_PHRASES,
    *LICENSE_NAMES,
    *(
        Template(label, text, least_score=0.7)
        for label, text in LICENSE_HEADERS.items()
    ),
)
