import re

from bookroute.llm import contamination
from bookroute.llm.contamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def brute(text, items, width):
    """Hit words and items by comparing every window with every position."""
    words = WORD.findall(lower(text))
    hit, found = set(), set()
    for item_id, item in items:
        own = WORD.findall(lower(item))
        for i in range(max(len(own) - width, 0) + 1 if own else 0):
            window = own[i:i + width]
            for j in range(len(words) - len(window) + 1):
                if words[j:j + len(window)] == window:
                    hit.update(range(j, j + len(window)))
                    found.add(item_id)
    return len(words), len(hit), sorted(found)


ITEMS = [("2", "What is the capital of France, dear friend?"), ("10", "one two three four five six"), ("3", "Hé"),
         ("4", None), ("5", " ?!"), ("6", "a a a a"), ("10", "one two three four five six"), ("7", "two three")]
TEXTS = [None, "", "...", "ONE, two\nthree -- four! five six", "one two three five", "hé HÉ hé", "a a a a a a b",
         "xone two three four", "so: what is the capital  OF france? dear", "twothree two\x00three", "é one two three four"]


def test_matches_a_search_by_hand(spark, docs_of):
    bench = spark.createDataFrame(ITEMS, "item_id string, text string")
    got = {r.doc_id: r for r in find_contamination(docs_of(TEXTS), bench, 4).collect()}
    for i, text in enumerate(TEXTS):
        assert (got[i].n_words, got[i].n_hit, got[i].item_ids) == brute(text, ITEMS, 4), text
        inside = [w for s in got[i].hit_spans for w in WORD.findall(lower(text[s.start:s.end]))]
        assert len(inside) == got[i].n_hit
        assert got[i].source == "web"


def test_spans_point_into_the_original_text(spark, docs_of):
    bench = spark.createDataFrame([(1, "alpha beta gamma")], "item_id int, text string")
    text = "Été — Alpha,\n BETA (gamma)! rest"
    row = find_contamination(docs_of([text]), bench, 3).first()
    assert [text[s.start:s.end] for s in row.hit_spans] == ["Alpha,\n BETA (gamma"]


def test_several_automata_give_the_same_rows(spark, docs_of, monkeypatch):
    bench = spark.createDataFrame(ITEMS, "item_id string, text string")
    once = sorted(find_contamination(docs_of(TEXTS), bench, 4).collect())
    monkeypatch.setattr(contamination, "AUTOMATON_BYTES", 40)
    assert sorted(find_contamination(docs_of(TEXTS), bench, 4).collect()) == once


def test_empty_tables(spark, docs_of):
    none = spark.createDataFrame([], "item_id string, text string")
    assert [r.n_hit for r in find_contamination(docs_of(["a b"]), none).collect()] == [0]
    assert find_contamination(docs_of([]), none).collect() == []
