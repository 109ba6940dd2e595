"""Licence notices in usual wordings that differ from the templates."""

from __future__ import annotations

import numpy as np
import pytest

from conformer.llm import licenses


@pytest.mark.parametrize(("notice", "license"), [
    ("This file is licensed under the Apache License 2.0", "Apache-2.0 short"),
    ("Code is licensed under the MIT license", "MIT short"),
    ("The tool is licensed under the GNU General Public License, version 2", "GPL-2.0"),
    ("The library is licensed under the GNU Lesser General Public License version 3", "LGPL-3.0"),
    ("The server is licensed under the GNU Affero General Public License version 3", "AGPL-3.0"),
    ("All text is licensed under CC BY 4.0", "CC-BY-4.0 short"),
    ("All text is licensed under CC-BY-SA 4.0", "CC-BY-SA-4.0 short"),
    ("These pictures are licensed under a Creative Commons Attribution-ShareAlike 4.0 International license", "CC-BY-SA-4.0"),
    ("To the extent possible under law, the authors have waived all copyright and related or neighboring rights to this work", "CC0-1.0"),
    ("It is distributed under the Boost Software License, version 1.0", "BSL-1.0"),
])
def test_usual_wordings_are_found(notice, license):
    text = f"Some words before. {notice}, and some after."
    assert [name for name, *_ in licenses.find_notices(np.frombuffer(text.encode(), np.uint8))] == [license]


def test_each_template_is_found_as_itself():
    for name, text in licenses.TEMPLATES.items():
        assert [found for found, *_ in licenses.find_notices(np.frombuffer(text.encode(), np.uint8))] == [name]
