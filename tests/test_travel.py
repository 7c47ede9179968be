from __future__ import annotations

import pytest
from tidewater.sources.html import parse_cards


def test_card_parser_skips_decoys_and_adverts():
    # made-up page for the test: an advert title, a nested decoy description, a missing score
    html = ('<div class="ad"><div class="hc-title">Advert</div></div>'
            '<div class="hc-card"><div class="hc-title"> H&ocirc;tel A </div><div class="hc-score">9,5</div>'
            '<a class="hc-link" href="https://x.example/a.html?x=1">See</a>'
            '<div class="hc-desc-box"><div class="hc-extra"><div class="hc-desc">Sponsored</div></div>'
            '<div class="hc-desc">Real &amp; quiet</div></div></div>'
            '<div class="hc-card"><div class="hc-title">B</div><a class="hc-link" href="/b.html">See</a>'
            '<div class="hc-desc-box"><div class="hc-desc">Two<p>unclosed</div></div></div>')
    cards = parse_cards(html)
    assert [c["title"] for c in cards] == ["Hôtel A", "B"]
    assert cards[0]["desc"] == "Real & quiet" and cards[0]["score"] == "9,5"
    assert cards[1]["score"] is None and cards[1]["desc"] == "Twounclosed"
