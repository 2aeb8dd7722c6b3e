"""Reading raw landed payload files."""

import json
import os
import tempfile
from decimal import Decimal

from shelfprice.operators import inflation as I
from shelfprice.sources import landed


def write(folder, name, payload):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(payload)


def test_rate_payloads_keep_file_and_position_order(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write(folder, "a.json", json.dumps([{"data": "01/01/2020", "valor": "0,50"},
                                        {"data": "01/02/2020", "valor": "0.25"}]))
    write(folder, "b.json", json.dumps([{"data": "01/02/2020", "valor": "9,99"}]))
    write(folder, "c.json", "{not json")
    rows = landed.read_rate_payloads(spark, folder, "cpi").orderBy("batch_id", "seq").collect()
    assert [(r.batch_id, r.seq, r.data, r.valor) for r in rows] == [
        (1, 0, "01/01/2020", "0,50"), (1, 1, "01/02/2020", "0.25"), (2, 0, "01/02/2020", "9,99")]
    assert all(r.landed_at for r in rows)
    parsed = I.parse_rate_rows(landed.read_rate_payloads(spark, folder, "cpi"))
    assert parsed.where("ok").count() == 3


def test_feed_arrays_number_records_in_arrival_order(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rec = {"categoria": "Sal", "nome": "Sal Refinado 1kg", "marca": "M", "preco": 2.5, "volume": "1.0kg",
           "preco_por_kg": 2.5, "url": "https://shop.example/sal_refinado_1kg/p"}
    write(folder, "1.json", json.dumps([rec, dict(rec, nome="Sal Grosso 1kg")], indent=4, ensure_ascii=False))
    write(folder, "2.json", json.dumps([dict(rec, nome="Açúcar 1kg", categoria="Açúcar")], ensure_ascii=False))
    write(folder, "3.json", "[]")
    rows = landed.read_feed_arrays(spark, folder, "s1").orderBy("seq").collect()
    assert [(r.seq, r.nome) for r in rows] == [(1, "Sal Refinado 1kg"), (2, "Sal Grosso 1kg"), (3, "Açúcar 1kg")]
    assert rows[0].preco == Decimal("2.50")


def test_landed_payloads_ingest_end_to_end(spark):
    import datetime as dt
    import uuid

    from shelfprice import schemas
    from shelfprice.plans import loads
    from shelfprice.sources.storage import shared_dir

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write(folder, "2024-01.json", json.dumps([{"data": f"01/{m:02d}/2023", "valor": "0,5"} for m in range(1, 13)]))
    write(folder, "2024-02.json", json.dumps([{"data": "01/12/2023", "valor": "0,9"},
                                              {"data": "01/01/2024", "valor": "1.0"},
                                              {"data": "", "valor": "1.0"}]))
    feed = landed.read_rate_payloads(spark, folder, "cpi")
    stored = spark.createDataFrame([(1, "cpi", dt.date(2022, 12, 1), 0.3)], schemas.STORED_RATES)
    path = loads.stage_table(stored, f"{shared_dir(spark)}/tests/{uuid.uuid4().hex}/rates")
    res = loads.rate_ingest_job(feed, path)
    assert res.counts == {"inserted": 13, "duplicate": 1, "rejected": 1, "received": 15}
    rates = {r.month: (r.rate_id, r.rate_pct) for r in res.table.collect()}
    assert rates[dt.date(2023, 12, 1)][1] == 0.5 and rates[dt.date(2024, 1, 1)] == (14, 1.0)
    assert sorted(v[0] for v in rates.values()) == list(range(1, 15))
    again = loads.rate_ingest_job(landed.read_rate_payloads(spark, folder, "cpi"), path)
    assert again.counts.get("inserted", 0) == 0 and again.table.count() == 14
