"""Main text of made-up pages in frames that the training pages do not have."""

import random

import pytest

from cellwatch.llm import webtext


def prose(rnd, n):
    return " ".join("".join(rnd.choice(["ta", "ko", "ri", "mu", "sen"]) for _ in range(rnd.randint(1, 4))) for _ in range(n)).capitalize() + "."


def page(seed):
    rnd = random.Random(seed)
    body = "".join(f"<p>{prose(rnd, rnd.randint(5, 60))}" for _ in range(rnd.randint(2, 8)))
    return (f"<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><ul><li><a href=/a>{prose(rnd, 1)}</a></ul></nav>"
            f"<div class=ad>{prose(rnd, 6)}</div><article><h1>{prose(rnd, 4)}</h1>{body}</article><footer>&copy; {prose(rnd, 5)}</footer>")


@pytest.fixture(scope="module")
def chain():
    return webtext.train(page(i) for i in range(60))


def test_held_out_pages(chain):
    for i in range(100, 160):
        blocks = webtext.blocks(page(i))
        assert chain.label([webtext.features(b) for b in blocks]) == ["in article" in b.around for b in blocks]


def test_other_frames(chain):
    rnd = random.Random(5)
    a, b, c = (prose(rnd, n) for n in (30, 12, 45))
    other = [prose(rnd, n) for n in (8, 9, 25, 30, 7)]
    html = (f"<body><div class='cookie consent'>{other[0]}</div><div id=menu><a href=1>{prose(rnd, 2)}</a></div>"
            f"<div class='content'><h1>Title &amp; more</h1><p>{a}\n</p><div class=advert><p>{other[1]}</p></div><p>{b}<p>{c}</div>"
            f"<div class=sidebar><p>{other[4]}</p></div><div class='comments'><p>{other[2]}</p><p>{other[3]}</p></div>")
    assert webtext.main_text(html, chain) == "\n\n".join(["Title & more", a, b, c])


def test_viterbi_finds_the_best_labelling():
    rnd = random.Random(1)
    field = webtext.ChainField({str(i): rnd.gauss(0, 1) for i in range(9)})
    field.steps += [[0.7, -0.4], [-0.9, 0.6]]
    for _ in range(20):
        seq = [[str(rnd.randrange(9))] for _ in range(7)]
        total = lambda bits: (sum(field.weights[f[0]] for f, b in zip(seq, bits) if b)
                              + sum(field.steps[a, b] for a, b in zip(bits, bits[1:])))
        best = max(([n >> i & 1 for i in range(7)] for n in range(128)), key=total)
        assert [int(x) for x in field.label(seq)] == best


@pytest.mark.parametrize("html,texts", [
    (None, []), ("", []), ("plain  &lt;text", ["plain <text"]), ("<p>a<p>b<b>c</p>d", ["a", "bc", "d"]), ("</div><p>x<!-- y -->\xa0z", ["x z"]),
    ("<style>p{}</style><script>if (a < b) '<p>no</p>'</script>a<br>b", ["a b"]), ("<ul><li>1<li>2</ul><table><tr><td>3<td>4", ["1", "2", "3 4"]),
    ("<head><title>t</title><body>x", ["x"]), ("<" * 50, ["<" * 50])])
def test_blocks(html, texts):
    assert [b.text for b in webtext.blocks(html)] == texts


def test_odd_rows(spark):
    rows = [(i, "u", page(i)) for i in range(30)] + [(30, None, None), (31, "u", ""), (None, "u", page(1)), (1, "u", page(1)), (32, "u", "<p>" * 20000)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' as text", "1 as row", "2 as main_text")
    got = webtext.extract_main_text(df)
    assert got.select("row.*").columns == df.columns
    texts = [(r.row.page_id, r.main_text) for r in got.collect()]
    assert len(texts) == 35 and [t for i, t in texts if i in (30, 31, 32)] == ["", "", ""]
    assert len({t for i, t in texts if i in (1, None)}) == 1
    assert webtext.extract_main_text(df.limit(0)).collect() == []


@pytest.mark.parametrize("tag", ["noscript", "template", "svg"])
def test_blocks_inside_hidden_elements_stay_hidden(tag):
    page = f"<head><title>Made up</title><{tag}><div>not in the head</div></{tag}></head><body><p>one</p><{tag}><div>Enable scripts<p>now</p></div></{tag}><div>two</div>"
    assert [b.text for b in webtext.blocks(page)] == ["one", "two"]
    assert [b.text for b in webtext.blocks("<head><title>never closed<div>seen</div>")] == ["seen"]
