"""Personal data of one kind in a row. All numbers are made up for the test."""

import pytest

from panelwright.llm import pii


@pytest.fixture(scope="module")
def model():
    return pii.train_shapes()


@pytest.mark.parametrize("text, masked", [
    ("Call (212) 555-0142\n(303) 555-0171\n(617) 555-0135 now", "Call [PHONE]\n[PHONE]\n[PHONE] now"),
    ("Call 303.555.0148 415.555.0127 now", "Call [PHONE] [PHONE] now"),
    ("Call +1 (212) 555-0142\n(303) 555-0171 now", "Call [PHONE]\n[PHONE] now"),
    ("Cards 4111111111111111 4012888888881881 expire", "Cards [CARD] [CARD] expire"),
    ("Card 4111 1111 1111 1111 4111 1111 1111 1111 expires", "Card [CARD] [CARD] expires"),
])
def test_each_number_in_a_row_is_masked(model, text, masked):
    (base, added), = pii.find_spans([text], model)
    assert pii.mask(text, [*base, *added]) == masked
