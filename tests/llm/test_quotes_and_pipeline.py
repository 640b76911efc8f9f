"""Conversations put in reply order, and the corpus pipeline end to end."""

import corpus_pipeline
from adresponse.llm.quote_links import reply_ordered
from adresponse.sources.tables import read_table

# Made-up mails; each quotes others in the usual ways.
MAILS = [
    (1, 0, "user", "Shall we meet\non Monday?"),
    (1, 1, "user", "Different topic: the budget."),
    (1, 2, "assistant", "> shall we meet\n> on monday\nYes, at ten."),
    (1, 3, "user", ">> Shall we meet\n>> on Monday?\n> Yes, at ten.\n\nFine."),
    (1, 4, "assistant", "Noted.\n> Different topic: the budget."),
    (1, 5, "user", "> words nobody wrote"),
    (2, 0, "user", "> Yes, at ten."),
    (2, 1, None, None),
    (None, 1, "user", "no conversation"),
]


def test_reply_order(spark):
    table = spark.createDataFrame([(*m, "x") for m in MAILS], "conv_id long, turn long, role string, text string, thread string")
    rows = {(r.conv_id, r.turn): (r.thread, r.reply_to, r.depth, r.text) for r in reply_ordered(table).collect()}
    assert rows == {
        (1, 0): (0, None, 0, "Shall we meet\non Monday?"), (1, 1): (1, None, 0, "Different topic: the budget."),
        (1, 2): (0, 0, 1, "Yes, at ten."), (1, 3): (0, 2, 2, "\nFine."), (1, 4): (1, 1, 1, "Noted."),
        (1, 5): (5, None, 0, ""), (2, 0): (0, None, 0, ""), (2, 1): (1, None, 0, None), (None, 1): (1, None, 0, "no conversation")}
    assert reply_ordered(table.limit(0)).count() == 0


def test_trimmed_quotes(spark):
    # Made-up mails; the replies quote a sentence, a line and a newly wrapped part of two sentences.
    mails = ["The hall is free. Shall we take it for the whole week? It has chairs.\nBring a lamp", "The bus leaves at nine. It has chairs too.",
             "> Shall we take it for the whole week?\nYes.", "> Bring a lamp\nWhich one?",
             "> The bus leaves\n> at nine. It has chairs\n> too.\nGood."]
    table = spark.createDataFrame([(1, i, "user", m) for i, m in enumerate(mails)], "conv_id long, turn long, role string, text string")
    assert {r.turn: r.reply_to for r in reply_ordered(table).collect()} == {0: None, 1: None, 2: 0, 3: 0, 4: 1}


def test_quotes_of_repeated_words(spark):
    # Made-up mails; several say the same.
    mails = ["Thanks", "> Thanks\nSure", "Thanks", "> Thanks\nAny time", "Thanks"]
    table = spark.createDataFrame([(1, i, "user", m) for i, m in enumerate(mails)], "conv_id long, turn long, role string, text string")
    assert {r.turn: r.reply_to for r in reply_ordered(table).collect()} == {0: None, 1: 0, 2: None, 3: 2, 4: None}


def test_long_chains_of_replies(spark):
    rows = [(1, i, "user", f"message {i}\n> message {i - 1}") for i in range(40)]
    got = reply_ordered(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.thread, r.depth) for r in sorted(got, key=lambda r: r.turn)] == [(0, i) for i in range(40)]


def test_pipeline_runs_and_keeps_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = read_table(spark, folder, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
    left = corpus_pipeline.run(spark, folder)
    assert 0.5 * before < left.count() <= before and {"doc_id", "ids"} <= set(left.columns)
