"""Places of many matches in one text, and what the labelers find."""

from pyspark.sql import functions as F

from peloton.llm.personal_data import STRETCH, find_personal_data, label_model, written


def test_places_go_on_from_stretch_to_stretch(spark):
    n = 3 * STRETCH + 5
    texts = ["é 10.0.0.7 " * n, "10.0.0.7 " * STRETCH, "10.0.0.7", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in find_personal_data(docs, {}).select("doc_id", written(F.col("_known")).alias("spans")).collect()}
    assert got[0] == ",".join(f"ip:{11 * i + 2}:{11 * i + 10}" for i in range(n))
    assert got[1] == ",".join(f"ip:{9 * i}:{9 * i + 8}" for i in range(STRETCH))
    assert (got[2], got[3]) == ("ip:0:8", "")


def test_names_are_found_by_votes(spark):
    # Invented persons. Most are told by one labeler, some by several; places and openings of sentences are not names.
    persons = ["Maria Quendel", "Peter Ostrowick", "Julia Tannberg", "Zorin Malvek", "Ylva Brandt-Holm"]
    texts = [f"we met {t}{p} at noon" for p in persons for t in ("", "Dr. ", "Mrs ") if t or p[0] not in "ZY"] * 4
    texts += [f"my name is {p}, thanks" for p in persons] * 4
    plain = ["The Green door", "near Hollow Street now", "on Monday March came", "This Old song", "at Tannberg University we", "no names"] * 8
    docs = spark.createDataFrame(list(enumerate([*texts, *plain, None])), "doc_id long, text string")
    found = find_personal_data(docs).select("doc_id", "text", "_spans").collect()
    for r in found:
        names = [s["value"] for s in r["_spans"] if s["kind"] == "person"]
        if r.doc_id < len(texts):
            assert len(names) == 1 and names[0].split(" ", 1)[-1] in r.text and any(p in names[0] for p in persons), r.text
        else:
            assert names == [], r.text


def test_labelers_weigh_by_their_agreement():
    # The first two labelers agree; the third speaks at random and must not decide.
    patterns = {(1, 1, 1): 50, (1, 1, 0): 50, (0, 0, 1): 200, (0, 0, 0): 200, (1, -1, 0): 10, (-1, 0, 1): 10}
    belief = label_model(patterns)
    assert all((belief[p] > 0.5) == (1 in p[:2]) for p in patterns)
    assert label_model({}) == {}
