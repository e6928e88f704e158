"""Templates for license detection: short exact phrases and standard license notices."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """License text to match, with its label and the minimum similarity score, from 0 to 1 (exact match)."""

    name: str
    label: str
    text: str
    min_score: float


def exact_template(text: str, label: str) -> LicenseTemplate:
    """Create a template for a short phrase that must match word for word."""
    return LicenseTemplate(text, label, text, 1.0)


def fuzzy_template(label: str, text: str) -> LicenseTemplate:
    """Create a template for a longer notice that tolerates word insertions, deletions and substitutions."""
    return LicenseTemplate(f"{label} notice", label, text, 0.7)


def _gnu_notice(
    label: str, work_type: str, title: str, version: str
) -> LicenseTemplate:
    return fuzzy_template(
        label,
        f"This {work_type} is free software: you can redistribute it and/or modify it under the terms of the GNU {title} "
        f"Public License as published by the Free Software Foundation, either version {version} of the License, or "
        "(at your option) any later version.",
    )


CORE_PHRASES = (
    exact_template("under the mit license", "mit"),
    exact_template("apache license version 2", "apache-2"),
    exact_template("cc by nc", "cc-by-nc"),
)

TEMPLATES = (
    *CORE_PHRASES,
    exact_template("all rights reserved", "all-rights-reserved"),
    exact_template("bsd 2 clause", "bsd"),
    exact_template("bsd 3 clause", "bsd"),
    exact_template("cc by 4 0", "cc-by"),
    exact_template("cc by nd", "cc-by-nd"),
    exact_template("cc by sa", "cc-by-sa"),
    exact_template("cc0 1 0", "cc0"),
    exact_template("creative commons attribution 4 0", "cc-by"),
    exact_template("creative commons attribution noncommercial", "cc-by-nc"),
    exact_template("creative commons attribution sharealike", "cc-by-sa"),
    exact_template("gnu affero general public license", "agpl"),
    exact_template("gnu general public license version 2", "gpl-2"),
    exact_template("gnu general public license version 3", "gpl-3"),
    exact_template("gnu lesser general public license", "lgpl"),
    exact_template("mozilla public license version 2", "mpl-2"),
    exact_template("spdx license identifier apache 2 0", "apache-2"),
    exact_template("spdx license identifier gpl 2 0", "gpl-2"),
    exact_template("spdx license identifier gpl 3 0", "gpl-3"),
    exact_template("spdx license identifier mit", "mit"),
    _gnu_notice("agpl", "program", "Affero General", "3"),
    _gnu_notice("gpl-2", "program", "General", "2"),
    _gnu_notice("gpl-3", "program", "General", "3"),
    _gnu_notice("lgpl", "library", "Lesser General", "2.1"),
    fuzzy_template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    fuzzy_template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
    ),
    fuzzy_template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    fuzzy_template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so",
    ),
    fuzzy_template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    fuzzy_template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
        "binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
)
