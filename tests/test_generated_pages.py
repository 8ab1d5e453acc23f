"""Product pages written from generated fields, parsed back by the page rules."""

import html

from hypothesis import given, settings, strategies as st

from vitrine.functions.page_rules import page_facts

# Made-up field text: letters of three scripts plus characters markup must escape.
TEXT = st.text(alphabet=st.sampled_from(list("abcXYZ жёЖ é&<>\"'#;,")), min_size=1, max_size=12).filter(
    lambda s: s.strip() == s and s != ""
)


def render(title, subtitle, details, materials, photos, minified):
    e = lambda s: html.escape(s, quote=True)
    sep = "" if minified else "\n    "
    items = sep.join(f"<li>{e(d)}</li>" for d in details)
    mats = "".join(f"<li>{e(m)}</li>" for m in materials)
    imgs = "".join(f'<img itemprop="image" src="{e(p)}">' for p in photos)
    return (
        "<!DOCTYPE html><html><head><title>x</title><script>if(a<b){q.push(\"</p>\")}</script></head><body>"
        f'<h2 class="main-title">decoy</h2><h1 class="main-title">{e(title)}</h1>'
        f'<div id="product-description-short"> <p>{e(subtitle)}</p><p>more</p></div>'
        f'<ul class="product_infos_tabs"><li><a>D</a><div><ul>{sep}{items}{sep}<li>Ref. AAA-BBB-CCC/DDD M</li>{sep}</ul></div></li>'
        f"<li><a>M</a><div><ul>{mats}</ul></div></li></ul>{imgs}"
    )


@settings(max_examples=60, deadline=None)
@given(TEXT, TEXT, st.lists(TEXT, min_size=1, max_size=5), st.lists(TEXT, max_size=4), st.lists(TEXT, max_size=3), st.booleans())
def test_fields_survive_markup(title, subtitle, details, materials, photos, minified):
    f = page_facts(render(title, subtitle, details, materials, photos, minified))
    assert f["title"] == title
    assert f["subtitle"] == subtitle
    kept = [t for t, is_el in zip(f["details_text"], f["details_is_element"]) if is_el]
    assert kept == details + ["Ref. AAA-BBB-CCC/DDD M"]
    assert f["materials_list"] == materials
    assert f["photos"] == photos
    assert "Ref. AAA-BBB-CCC/DDD M" in f["li_sole"]
