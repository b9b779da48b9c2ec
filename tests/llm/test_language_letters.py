from ripple.llm.language import identify, train

from .rows import documents, words


def test_numbers_and_signs_are_no_letters(spark):
    docs = documents(spark, ["² ½ 3", "Ⅳ ٣ _", "漢", words(1, 20)])
    found = identify(docs, *train(docs), keep=["doc_id"]).orderBy("row.doc_id").collect()
    assert [r.language for r in found] == ["und", "und", "en", "en"] and [r.score for r in found[:2]] == [0, 0]
