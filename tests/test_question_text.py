"""Question texts, formatted values and the question bank."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from factlens.operators import packaging as pk
from factlens.plans import questions


def test_placeholders_are_filled_once(spark):
    fields = {"timeframe": F.lit("{StatObject} now"), "StatObject": F.lit("team"), "SeasonCode": F.lit(None)}
    texts = {"Who had more {TIMEFRAME}?": "Who had more {StatObject} now?", "{statobject}{StatObject}{x}": "teamteam{x}",
             "a {SeasonCode} b {": "a  b {", "{x{timeframe}}": "{x{StatObject} now}", "": "", "plain": "plain"}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", pk.filled_text(F.col("t"), fields).alias("f"))
    assert {r.t: r.f for r in rows.collect()} == texts


def test_values_follow_their_template(spark):
    cases = [(2.5, "INT", "3"), (-2.5, "INT", "-3"), (1.005, "FLOAT2", "1.01"), (1234567.0, "FLOAT1", "1234567.0"),
             (-0.001, "PCT2", "0.00%"), (12.0, "PCT0", "12%"), (1.5e12, "FLOAT2", "1500000000000.00"), (0.1249999999999999, "FLOAT2", "0.12"),
             (3.0, "FLOAT", None), (3.0, "float2", None), (3.0, "", None), (None, "INT", None), (3.0, None, None)]
    rows = spark.createDataFrame([(i, v, t) for i, (v, t, _) in enumerate(cases)], "i int, v double, t string")
    found = rows.select("i", pk.value_text(F.col("v"), F.col("t")).alias("x")).orderBy("i").collect()
    assert [r.x for r in found] == [x for *_, x in cases]


@pytest.mark.parametrize("folder", ["odd"])
def test_bank_holds_every_question(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    bank = questions.question_bank(spark, data_dir, timeframe="this year")
    sources = {"sports": questions.two_answer_questions, "finance": questions.stock_questions, "titles": questions.title_questions}
    assert dict(bank.groupBy("domain").count().collect()) == {d: made(spark, data_dir).count() for d, made in sources.items()}
    assert bank.where("question_text is null or question_text like '%{%' or value_text_1 is null").count() == 0
    hits = bank.where("question_code = 'BB.hits'").first()
    assert hits.question_text == "Who had more hits this year?" and int(hits.value_text_1) >= int(hits.value_text_2)
    gain = {r.question_text for r in bank.where("question_code = 'FIN.close_change_pct'").collect()}
    assert gain == {f"Which had the higher close change pct over {n} days?" for n in (1, 5, 20)}
