"""Small document tables for the tests; their texts are made up."""

PASSAGE = ("the river rose over the lower road and the ferry waited until the evening bell had rung twice "
           "while the miller counted sacks of barley and wrote each number in a narrow book ") * 2

SHAPE = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string"


def documents(spark, texts, sources=None, langs=None, first=1):
    """A documents table with two extra columns whose names clash with those of results."""
    rows = [(first + i, t, (langs or {}).get(i, "en"), sources[i] if sources else "web", None if t is None else len(t), "x", None)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SHAPE)


#: Null, empty and blank texts, a repeated text, odd characters, one word, and a long text.
ODD_TEXTS = [None, "", " \n\t ", "one", PASSAGE, PASSAGE, PASSAGE.replace(" ", "\n"), "é́ \U0001f600 中文 x\x00y",
             "a " * 30000, "'s 'll don't  12345   \n\n x", "<|endoftext|> SHOUT!! 7", PASSAGE + "end"]
