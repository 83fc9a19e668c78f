"""Validation, per-run dedupe, history collapse, upsert and id assignment against a
brute-force Python version computed from the extracted offers and the stored catalog."""

import datetime as dt

import duckdb
import pytest

from offerforge.plans import jobs

def reason(o):
    if o['category_id'] is None or not o['domain'] or not o['link']: return 'no_key'
    if o['price'] is None or o['price'] <= 0: return 'no_price'
    if o['fetched_at'] is None: return 'no_time'
ordk = lambda o: (o['fetched_at'], o['page_id'], o['pos'])
def dedupe(rows):
    best = {}
    for o in rows:
        k = (o['run_id'], o['site'], o['link'])
        if k not in best or ordk(o) < ordk(best[k]): best[k] = o
    return list(best.values())
def collapse(rows):
    h = {}
    for o in rows:
        k = (o['category_id'], o['domain'], o['link'])
        f, l = h.get(k, (o, o))
        h[k] = (o if ordk(o) < ordk(f) else f, o if ordk(o) > ordk(l) else l)
    return h
def utc(t): return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t is not None and t.tzinfo else t
def upsert(h, cat):
    out = {}
    minid = {}
    for r in cat:
        k = (r[1], r[2], r[3]); minid[k] = min(minid.get(k, r[0]), r[0])
    for r in cat:
        k = (r[1], r[2], r[3])
        row = dict(id=r[0], key=k, title=r[4], price=r[5], old_price=r[6], in_stock=None if r[7] is None else r[7] == 1, created_at=utc(r[8]), updated_at=utc(r[9]))
        if k in h and r[0] == minid[k]:
            f, l = h[k]; row.update(price=l['price'], old_price=l['old_price'], in_stock=l['in_stock'], updated_at=l['fetched_at'])
        out[r[0]] = row
    m = max(r[0] for r in cat)
    new = sorted((k for k in h if k not in minid), key=lambda k: (k[1].encode(), k[2].encode(), k[0]))
    for i, k in enumerate(new, 1):
        f, l = h[k]
        out[m + i] = dict(id=m + i, key=k, title=f['title'], price=l['price'], old_price=l['old_price'], in_stock=l['in_stock'], created_at=f['fetched_at'], updated_at=l['fetched_at'])
    return out
def norm(rows):
    return {r.id: dict(id=r.id, key=(r.category_id, r.domain, r.link), title=r.title, price=r.price, old_price=r.old_price, in_stock=r.in_stock, created_at=r.created_at, updated_at=r.updated_at) for r in rows}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalog_jobs_match_brute_force(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    offers = [r.asDict() for r in jobs.all_site_offers(spark, d).collect()]
    kept = [o for o in offers if reason(o) is None]
    cat = duckdb.sql(f"select id, category_id, lower(domain_name), link, title, price, oldprice, instock, "
                     f"created_date, last_update from '{d}/catalog_rows.parquet'").fetchall()
    assert norm(jobs.upsert_catalog(spark, d).collect()) == upsert(collapse(kept), cat)
    assert norm(jobs.crawl_all_sites(spark, d).collect()) == upsert(collapse(dedupe(kept)), cat)
