import re

from vitrine.functions import html_tree
from vitrine.functions.html_tree import Comment, Element, iter_elements, parse_html


def tags(root):
    return [e.tag for e in iter_elements(root)]


def find(root, tag):
    return [e for e in iter_elements(root) if e.tag == tag]


def test_void_elements_take_no_children():
    root = parse_html("<div><img src=a><br><span>x</span></div>")
    div = find(root, "div")[0]
    assert [c.tag for c in div.children] == ["img", "br", "span"]


def test_list_items_and_paragraphs_close_implicitly():
    root = parse_html("<ul><li>a<li>b</ul><p>one<p>two<div>three</div>")
    assert [li.text() for li in find(root, "li")] == ["a", "b"]
    assert [p.text() for p in find(root, "p")] == ["one", "two"]
    assert find(root, "div")[0].parent.tag == "#document"


def test_script_text_is_not_markup():
    root = parse_html('<script>if(a<b){q.push("</p>")}</script><p>x</p>')
    assert find(root, "script")[0].text() == 'if(a<b){q.push("</p>")}'
    assert len(find(root, "p")) == 1


def test_entities_decoded_in_text_and_attributes():
    root = parse_html('<a href="/p?a=1&amp;b=2">Navy &amp; grey &lt;b&gt;</a>')
    a = find(root, "a")[0]
    assert a.attrs["href"] == "/p?a=1&b=2"
    assert a.text() == "Navy & grey <b>"


def test_unmatched_end_tags_are_ignored_and_stray_p_end_makes_a_p():
    root = parse_html("<div><span>x</div></span>y</p>")
    assert tags(root) == ["div", "span", "p"]
    assert find(root, "div")[0].text() == "x"


def test_unclosed_document_ends_at_input_end():
    root = parse_html("<html><body><ul><li>a<li>b")
    assert [li.text() for li in find(root, "li")] == ["a", "b"]


def test_comments_are_child_nodes_without_text():
    root = parse_html("<ul><li>a</li><!-- c --></ul>")
    ul = find(root, "ul")[0]
    assert isinstance(ul.children[1], Comment)
    assert ul.text() == "a"


def test_element_positions_count_elements_only():
    root = parse_html("<div> text <p>1</p><!--c--><span>2</span></div>")
    p, span = find(root, "p")[0], find(root, "span")[0]
    assert (p.position, span.position) == (1, 2)


def test_sole_string_follows_single_children():
    root = parse_html("<li><b>Ref. 1</b></li><li><b>Ref.</b> 12</li><li>  x </li>")
    assert [li.sole_string() for li in find(root, "li")] == ["Ref. 1", None, "  x "]
    assert isinstance(find(root, "li")[0], Element)


def test_nested_lists_keep_their_own_items():
    root = parse_html("<ul><li>a<ul><li>a1<li>a2</ul><li>b</ul>")
    outer = find(root, "ul")[0]
    assert [c.tag for c in outer.children] == ["li", "li"]
    assert [li.text() for li in outer.children] == ["aa1a2", "b"]


def test_headings_close_each_other_and_anchors_do_not_nest():
    root = parse_html('<h1>x<h2>y</h2><a href="1">p<a href="2">q</a>')
    assert [e.tag for e in root.children] == ["h1", "h2", "a", "a"]
    assert [a.attrs["href"] for a in find(root, "a")] == ["1", "2"]


def test_first_of_repeated_attributes_wins_and_bare_attributes_are_empty():
    img = find(parse_html('<img src="a" src="b" itemprop>'), "img")[0]
    assert img.attrs == {"src": "a", "itemprop": ""}


def test_tables_in_tables_keep_their_rows():
    root = parse_html("<table><tr><td><ul><li>a<table><tr><td>1<td><p>2<tr><td>3</table></li><li>b</ul><td>c<tr><td>d</table>")
    outer, inner = find(root, "table")
    assert [len(row.children) for row in outer.children] == [2, 1]
    assert [row.text() for row in inner.children] == ["12", "3"]
    assert [li.text() for li in find(root, "li")] == ["a123", "b"]


def test_end_of_formatting_leaves_blocks_open():
    root = parse_html('<b><h1 class="main-title">x</b>y</h1><p>z</p><a href=1><div>p</a>q<a href=2>r</a></div>s')
    assert find(root, "h1")[0].text() == "xy"
    assert find(root, "p")[0].parent is root and find(root, "div")[0].text() == "pqr"


def test_title_and_textarea_hold_text():
    root = parse_html("<title>a <b>&amp; b</title><textarea><p>&lt;x</textarea><p>y</p>")
    assert find(root, "title")[0].text() == "a <b>& b" and find(root, "textarea")[0].text() == "<p><x"
    assert [p.text() for p in find(root, "p")] == ["y"]


def test_ordinary_tags_are_read_together_with_the_same_tree(monkeypatch):
    def nodes(root):
        return [(e.tag, e.attrs, e.position, [c if isinstance(c, str) else c.tag for c in e.children]) for e in iter_elements(root)]

    page = """<DIV Class="a>b" class='c' id=''>x<p>one<p title="1 &lt; 2">two</p></p>&amp;<ul><li>a<li>b<br></ul><svg><title>t</title></svg>
    <title>a &amp; <b></title><img src='/1.jpg' hidden><script>"<p>"</script><h1>h</h2></DIV>tail"""
    one_call = []
    monkeypatch.setattr(html_tree.HTMLParser, "parse_starttag", lambda self, i, read=html_tree.HTMLParser.parse_starttag: one_call.append(i) or read(self, i))
    together = nodes(parse_html(page))
    n_single = len(one_call)
    monkeypatch.setattr(html_tree, "ORDINARY_TAG", re.compile("(?!)"))
    assert nodes(parse_html(page)) == together
    assert n_single < (len(one_call) - n_single) / 2
