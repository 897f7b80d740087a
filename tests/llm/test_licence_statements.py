"""Short licence statements and their labels."""

import pytest

from learnlens.llm import licenses


@pytest.mark.parametrize("text, labels", [
    ("Licensed under CC BY-NC 4.0.", {"cc-by-nc"}),
    ("Text: CC BY 4.0", {"cc-by"}),
    ("Available under CC-BY-SA.", {"cc-by-sa"}),
    ("Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International", {"cc-by-nc-nd"}),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
     {"cc-by-sa"}),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", {"cc-by"}),
    ("BSD 3-Clause", {"bsd"}), ("under the MPL 2.0", {"mpl"}), ("LGPLv3 or later", {"lgpl"}), ("ISC License", {"isc"}),
    ("SPDX-License-Identifier: MIT", {"mit"}), ("// SPDX-License-Identifier: Apache-2.0", {"apache"}),
    ("Eclipse Public License - v 2.0", {"epl"}), ("Boost Software License 1.0", {"bsl"}),
    ("Licensed under the Apache 2.0 terms", {"apache"}),
    ("She studied under the MIT professor. Apache 2.0 server released.", set()),
    ("Please cc by Monday; die License mit Freunden; the general public", set())])
def test_statement_labels(text, labels):
    _, base, more, score = licenses.licence_index().scan(licenses.words_of(text))
    assert more == labels and not base and (score > 0) == bool(labels)
