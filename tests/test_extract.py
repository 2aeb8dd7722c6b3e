"""Extraction of product facts from pages."""

import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from shelfprice.operators import extract as X


def pages_df(spark, rows):
    return spark.createDataFrame(
        [(i + 1, "s", f"https://shop.example/u{i + 1}", 200,
          f'<html><head><script type="application/ld+json">{j}</script></head><body>{m}</body></html>', "Sal")
         for i, (j, m) in enumerate(rows)],
        "page_id long, store string, url string, status int, html string, category string")


# JSON-LD and markup cases with the expected (brand, price, unit price); None means no record.
PAGE_CASES = [
    ('{"name":"Arroz 5kg","brand":{"name":"Alfa"},"offers":{"lowPrice":20,"price":25}}', "",
     ("Alfa", "20.00", "4.00")),
    ('[{"name":"Feijão 1kg","brand":"Beta","offers":{"lowPrice":0,"price":"7.50"}},{"name":"x"}]', "",
     ("Beta", "7.50", "7.50")),
    ('{"name":"Sal 1kg","offers":{"price":2}}', '<i class="my-brand">No</i><b class="x brandName"> Gama </b>',
     ("Gama", "2.00", "2.00")),
    ('{"name":"Sal 1kg","offers":{"price":2}}', '<i class="my-brand">Delta</i>', ("Delta", "2.00", "2.00")),
    ('{"name":"Sal 1kg","offers":{"price":2}}', '<p itemprop="brand"><b itemprop="name">Eta</b></p>',
     ("Eta", "2.00", "2.00")),
    ('{"name":"Sal 1kg","offers":{"price":2}}', '<p itemprop="brand"></p><h1 itemprop="name">Sal 1kg</h1>',
     ("", "2.00", "2.00")),
    ('{"name":"Sal 1kg","offers":{"price":2}}', '<!-- <b class="brandName">Old</b> --><i class="brand">New</i>',
     ("New", "2.00", "2.00")),
    ('{"name":"Óleo 900ml","brand":{},"offers":{"price":7}}', "", ("", "7.00", "7.78")),
    ('{"name":"Sal 1kg","offers":[{"price":2}]}', "", None),
    ('{"name":"Sal 1kg","offers":{"lowPrice":"0","price":5}}', "", None),
    ('{"name":"Sal 1kg","offers":{"price":"4,99"}}', "", None),
    ('{"@type":"BreadcrumbList"}',
     '<script type="application/ld+json">{"name":"Sal 1kg","offers":{"price":2}}</script>', None),
    ('{oops', "", None),
    ('{"name":"Sal 1kg","offers":{"lowPrice":"","price":"3.335"}}', '<b class="brandName">  &amp; Cia </b>',
     ("& Cia", "3.34", "3.34")),
    ('{"name":"Sal 1kg","brand":"","offers":{"lowPrice":null,"price":3}}', '<b class="brandName">   </b><i class="brand">X</i>',
     ("", "3.00", "3.00")),
    ('[]', "", None),
    ('{"name":"Sal 1kg","brand":" Alfa ","offers":{"price":2}}', '<b class="brandName">X</b>', (" Alfa ", "2.00", "2.00")),
    ('{"name":"Sal 1kg","brand":{"name":" "},"offers":{"price":2}}', '<b class="brandName">X</b>', (" ", "2.00", "2.00")),
    # elements without text are passed over, also to the next form
    ('{"name":"Sal 1kg","offers":{"price":2}}', '<b class="brandName"></b><b class="brandName"><i></i>Tio</b>',
     ("Tio", "2.00", "2.00")),
    ('{"name":"Sal 1kg","offers":{"price":2}}', '<b class="brandName"><i>no</i></b><i class="brand"><br>Tia</i>',
     ("Tia", "2.00", "2.00")),
    ('{"name":"Sal 1kg","offers":{"price":2}}',
     '<div itemprop="brand"><div><img></div><p><b itemprop="name">&#193;gua &eacute;</b></p></div>', ("Água é", "2.00", "2.00")),
    ('{"name":"Sal 1kg","offers":{"price":2}}', '<b class="BRANDNAME" itemprop="name">No</b>', ("", "2.00", "2.00")),
]


def test_product_records_follow_the_page_cases(spark):
    df = pages_df(spark, [(j, m) for j, m, _ in PAGE_CASES])
    got = {r.page_id: (r.marca, str(r.preco), str(r.preco_por_kg)) for r in X.product_records(df).collect()}
    for i, (_, _, expected) in enumerate(PAGE_CASES):
        assert got.get(i + 1) == expected, (i + 1, got.get(i + 1), expected)


# Names and the pack label they carry; None means no size.
SIZE_CASES = [
    ("Arroz Branco 5kg", "5.0kg"), ("Café Moído 500G", "0.5kg"), ("Óleo de Soja 900ml", "0.9L"),
    ("Óleo de Soja 1L", "1.0l"), ("Óleo de Soja 1,5 Litros", "1.5L"), ("Macarrão 2x500g", "0.5kg"),
    ("Sal 1kg Grátis 100g", "1.0kg"), ("Açúcar 1.000g", "0.001kg"), ("Café 500gr", None),
    ("Feijão Preto", None), ("Sal 0g", "0.0kg"), ("Sal 0,5g", "0.0005kg"), ("Arroz 2 kg", "2.0kg"),
    ("Óleo 1 litro", "1.0L"), (None, None),
]


def test_pack_sizes(spark):
    df = spark.createDataFrame([(n,) for n, _ in SIZE_CASES], "name string")
    got = [r.pack_label for r in X.with_pack_size(df).collect()]
    assert got == [label for _, label in SIZE_CASES]


def test_valid_offers_drop_zero_and_missing_sizes(spark):
    df = pages_df(spark, [('{"name":"Sal 0g","offers":{"price":2}}', ""),
                          ('{"name":"Sal","offers":{"price":2}}', ""),
                          ('{"name":"","offers":{"price":2}}', ""),
                          ('{"name":"Sal 1kg","offers":{"price":-2}}', ""),
                          ('{"name":"Sal 1kg","offers":{"price":2}}', "")])
    assert [r.page_id for r in X.valid_offers(df).collect()] == [5]


def test_bad_json_does_not_fail_the_job(spark):
    # made-up broken payloads
    df = pages_df(spark, [('{"name": "x", ', ""), ('{"a": [1, 2', ""), ('nonsense', "")])
    assert X.product_records(df).count() == 0
    assert X.extract_jsonld(df).count() == 0


def test_unit_price_is_exact_decimal_half_up(spark):
    df = spark.createDataFrame([(Decimal("1.15"), 2.0), (Decimal("7.00"), 0.9)], "p decimal(18,2), s double")
    got = [r.u for r in df.select(X.unit_price(F.col("p"), F.col("s")).alias("u")).collect()]
    assert got == [Decimal("0.58"), Decimal("7.78")]
