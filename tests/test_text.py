"""Cleaning, accent folding and id parsing on hand-written cases."""

import pytest

from shopsight.functions.text import clean_text, fold_accents, full_text, numeric_id

CLEAN_CASES = [
    ("Aceite de Oliva 500 ml", "aceite de oliva ml", "aceite de oliva ml"),
    ("Coca-Cola Light 1.5L", "cocacola light l", "cocacola light l"),
    ("Ñoquis de Papá", "noquis de papa", "noquis de papa"),
    ("Vitamina C x 30", "vitamina c", "vitamina c"),
    ("vitamina c x 30", "vitamina", "vitamina"),
    ("Sal & Pimienta", "sal  pimienta", "sal  pimienta"),
    ("Pan\nLactal", "pan lactal", "pan lactal"),
    ("pack_6 7Up", "pack_ up", "pack_ up"),
    ("Té y Café", "te cafe", "te cafe"),
    ("12345", "", ""),
    ("", "", ""),
    ("\tLeche\t", "leche", "leche"),
    ("!" * 34 + "Pan", "pan", "!!pan"),
    ("x " * 33 + "pan", "pan", "x pan"),
    ("Té verde 绿茶 🔥 Γάλα", "te verde", "te verde"),
    ("Leche Entera", "leche entera", "leche entera"),
    (None, "", ""),
]


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "s string").select(expr.alias("o")).first()["o"]


@pytest.mark.parametrize("text,uncapped,capped", CLEAN_CASES)
def test_clean_text(spark, text, uncapped, capped):
    assert _one(spark, clean_text("s"), text) == uncapped
    assert _one(spark, clean_text("s", 32), text) == capped


def test_cleaning_all_cases_in_one_plan(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CLEAN_CASES], "s string")
    got = [r["c"] for r in df.select(clean_text("s").alias("c")).collect()]
    assert sorted(got) == sorted(u for _, u, _ in CLEAN_CASES)


@pytest.mark.parametrize(
    "text,folded",
    [
        ("Ñandú Über Ærø", "Nandu Uber AEro"),
        ("5 µg ŋ Ŋ ĸ Ħ ª º ñ Ĳ", "5 ug ng NG k H a o n IJ"),
        ("straße œuvre Łódź þorn", "strasse oeuvre Lodz thorn"),
        ("Γάλα 绿茶 🔥 ×÷ 1,5", "Γάλα 绿茶 🔥 ×÷ 1,5"),
        ("a b", "a b"),
    ],
)
def test_fold_accents(spark, text, folded):
    assert _one(spark, fold_accents("s"), text) == folded


@pytest.mark.parametrize(
    "text,expected",
    [("123", 123), (" 0123 ", 123), ("+5", 5), ("-7", -7), ("SKU-1", None), ("12a", None),
     ("1 2", None), ("", None), (None, None), ("99999999999999999999", None), ("\t42\n", 42)],
)
def test_numeric_id(spark, text, expected):
    assert _one(spark, numeric_id("s"), text) == expected


def test_full_text_keeps_leading_space(spark):
    df = spark.createDataFrame([(None, "Pan"), ("Almacén", None)], "c string, n string")
    assert [r[0] for r in df.select(full_text("c", "n")).collect()] == [" Pan", "Almacén "]


def test_cleaning_stays_in_generated_code(spark):
    df = spark.createDataFrame([("Pan",)], "s string").select(clean_text("s").alias("c"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_only_ascii_letters_join_a_lone_letter(spark):
    row = spark.createDataFrame([("Γ" * 34 + "a",)], "name string").select(clean_text("name", 32).alias("t")).first()
    assert row.t == "γγ"
