"""A direct, row-at-a-time model of the warehouse rules, used as the oracle for the Spark jobs.

It reads the small test tables with pyarrow, applies the change feeds one tick at a time in
plain Python dictionaries, and returns every table as a list of row dicts.  It shares no code
with the library, so a bug in the library's set-based formulation shows up as a difference.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import defaultdict

import pyarrow.parquet as pq


def rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def md5(text: str) -> str:
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def text(v) -> str:
    if v is None:
        return ""
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def hash_of(*values) -> str:
    return md5("".join(text(v) for v in values))


def date_map(src: str) -> dict:
    return {r["d_date_sk"]: r["d_date"] for r in rows(f"{src}/date_dim.parquet")}


def time_map(src: str) -> dict:
    return {r["t_time_sk"]: f"{r['t_hour']}:{r['t_minute']}:{r['t_second']}" for r in rows(f"{src}/time_dim.parquet")}


def silver_customer(r: dict) -> dict:
    return {
        "customer_id": r["c_customer_sk"],
        "customer_ext_id": r["c_customer_id"],
        "first_name": r["c_first_name"],
        "email_address_hash": None if r["c_email_address"] is None else md5(r["c_email_address"]),
        "last_name": r["c_last_name"],
        "preferred_cust_flag": r["c_preferred_cust_flag"],
        "birth_day": r["c_birth_day"],
        "birth_month": r["c_birth_month"],
        "birth_year": r["c_birth_year"],
        "created_date": r["c_created_date"],
        "is_deleted": False,
        "attribute_hash": hash_of(
            r["c_first_name"], r["c_last_name"], r["c_email_address"], r["c_preferred_cust_flag"],
            r["c_birth_day"], r["c_birth_month"], r["c_birth_year"], r["c_created_date"],
        ),
    }


def silver_store(r: dict) -> dict:
    return {
        "store_id": r["s_store_sk"],
        "store_ext_id": r["s_store_id"],
        "store_name": r["s_store_name"],
        "store_company_name": r["s_company_name"],
        "store_city": r["s_city"],
        "store_county": r["s_county"],
        "store_state": r["s_state"],
        "store_zip": r["s_zip"],
        "store_country": r["s_country"],
        "add_date": r["s_rec_start_date"],
        "discontinued_date": r["s_rec_end_date"],
        "is_deleted": False,
        "attribute_hash": hash_of(
            r["s_store_id"], r["s_store_name"], r["s_company_name"], r["s_city"], r["s_county"],
            r["s_state"], r["s_zip"], r["s_country"], r["s_rec_start_date"], r["s_rec_end_date"],
        ),
    }


def silver_item(r: dict) -> dict:
    return {
        "item_id": r["i_item_sk"],
        "item_ext_id": r["i_item_id"],
        "product_name": r["i_product_name"],
        "category": r["i_category"],
        "brand": r["i_brand"],
        "color": r["i_color"],
        "size": r["i_size"],
        "add_date": r["i_rec_start_date"],
        "discontinued_date": r["i_rec_end_date"],
        "is_deleted": False,
    }


def sold_at(date, time_text):
    if date is None or time_text is None:
        return None
    h, m, s = (int(x) for x in time_text.split(":"))
    return dt.datetime(date.year, date.month, date.day, h, m, s)


def silver_sale(r: dict) -> dict:
    return {
        "ticket_number": r["ss_ticket_number"],
        "customer_id": r["ss_customer_sk"],
        "store_id": r["ss_store_sk"],
        "item_id": r["ss_item_sk"],
        "quantity": r["ss_quantity"],
        "sales_price": r["ss_sales_price"],
        "ext_sales_price": r["ss_ext_sales_price"],
        "coupon_amt": r["ss_coupon_amt"],
        "paid_amount": r["ss_net_paid"],
        "ss_sold_date": r["ss_sold_date"],
        "sold_at": sold_at(r["ss_sold_date"], r["ss_sold_time"]),
        "is_deleted": False,
    }


def valid_sale(r: dict) -> bool:
    return (
        r["ss_customer_sk"] is not None
        and r["ss_item_sk"] is not None
        and r["ss_sales_price"] is not None
        and r["ss_quantity"] is not None
        and r["ss_quantity"] > 0
    )


def fact_row(s: dict) -> dict:
    t = s["sold_at"]
    return {
        "ticket_number": s["ticket_number"],
        "customer_id": s["customer_id"],
        "item_id": s["item_id"],
        "store_id": s["store_id"],
        "quantity": s["quantity"],
        "sales_price": s["sales_price"],
        "ext_sales_price": s["ext_sales_price"],
        "coupon_amt": s["coupon_amt"],
        "paid_amount": s["paid_amount"],
        "sold_at": t,
        "sale_year": None if t is None else t.year,
        "sale_month": None if t is None else t.month,
        "sale_day": None if t is None else t.day,
        "sale_hour": None if t is None else t.hour,
        "sale_minute": None if t is None else t.minute,
    }


CUSTOMER_COMPARE = ("customer_ext_id", "first_name", "last_name", "email_address_hash", "preferred_cust_flag",
                    "birth_day", "birth_month", "birth_year", "created_date")
STORE_COMPARE = ("store_ext_id", "store_name", "store_company_name", "store_city", "store_county", "store_state",
                 "store_zip", "store_country", "add_date", "discontinued_date")


def version_of(s: dict, start, extra_drop=("is_deleted",)) -> dict:
    v = {k: val for k, val in s.items() if k not in extra_drop}
    v.update({"from_dt": start, "to_dt": None, "current_flag": True})
    return v


def midnight(d):
    return None if d is None else dt.datetime(d.year, d.month, d.day)


def net_per_tick(feed: list[dict], keys: tuple[str, ...], single_tick=None) -> dict:
    """{tick: {key: net change row}} with duplicates collapsed, NULL keys dropped, ties checked."""
    seen, by = set(), defaultdict(lambda: defaultdict(list))
    for r in feed:
        ident = tuple(sorted((k, repr(v)) for k, v in r.items()))
        if ident in seen:
            continue
        seen.add(ident)
        key = tuple(r[k] for k in keys)
        if any(k is None for k in key):
            continue
        tick = single_tick or r["_commit_ts"].replace(second=0, microsecond=0)
        by[tick][key].append(r)
    out = {}
    for tick, groups in by.items():
        out[tick] = {}
        for key, rs in groups.items():
            rs.sort(key=lambda r: (r["_seq"], r["_action"] != "DELETE"), reverse=True)
            top = rs[0]
            if top["_action"] != "DELETE" and len(rs) > 1:
                second = rs[1]
                if second["_seq"] == top["_seq"] and second["_action"] != "DELETE":
                    raise ValueError(f"tie at {key}")
            out[tick][key] = top
    return out


class Model:
    """The warehouse, started from the whole source (or empty) and refreshed tick by tick."""

    def __init__(self, src: str, clean_slate: bool = False):
        self.src = src
        dates, times = date_map(src), time_map(src)
        self.dates, self.times = dates, times
        self.silver_c, self.silver_s, self.silver_i, self.silver_ss = {}, {}, {}, defaultdict(list)
        if not clean_slate:
            for r in rows(f"{src}/customer_src.parquet"):
                if r["c_customer_sk"] is not None:
                    r = dict(r, c_created_date=dates.get(r["c_first_sales_date_sk"]))
                    self.silver_c[r["c_customer_sk"]] = silver_customer(r)
            for r in rows(f"{src}/store_src.parquet"):
                if r["s_store_sk"] is not None:
                    self.silver_s[r["s_store_sk"]] = silver_store(r)
            for r in rows(f"{src}/item_src.parquet"):
                if r["i_item_sk"] is not None:
                    self.silver_i[r["i_item_sk"]] = silver_item(r)
            for r in rows(f"{src}/store_sales_src.parquet"):
                r = dict(r, ss_sold_date=dates.get(r["ss_sold_date_sk"]), ss_sold_time=times.get(r["ss_sold_time_sk"]))
                if valid_sale(r):
                    self.silver_ss[(r["ss_ticket_number"], r["ss_item_sk"])].append(silver_sale(r))
        self.dim_c = [version_of(s, midnight(s["created_date"])) for s in self.silver_c.values()]
        self.dim_s = [version_of(s, midnight(s["add_date"])) for s in self.silver_s.values()]
        self.dim_i = {k: {c: v for c, v in s.items() if c != "is_deleted"} for k, s in self.silver_i.items()}
        cust_keys = {v["customer_id"] for v in self.dim_c}
        store_keys = {v["store_id"] for v in self.dim_s}
        self.fact = defaultdict(list)
        for key, ss in self.silver_ss.items():
            for s in ss:
                if s["customer_id"] in cust_keys and s["item_id"] in self.dim_i and s["store_id"] in store_keys:
                    self.fact[key].append(fact_row(s))
        self.tick_orphans = []

    def refresh(self, feeds: dict[str, list[dict]], single_tick=None, as_of=None) -> None:
        nets = {
            "customer_changes": net_per_tick(feeds.get("customer_changes", []), ("c_customer_sk",), single_tick),
            "store_changes": net_per_tick(feeds.get("store_changes", []), ("s_store_sk",), single_tick),
            "item_changes": net_per_tick(feeds.get("item_changes", []), ("i_item_sk",), single_tick),
            "store_sales_changes": net_per_tick(feeds.get("store_sales_changes", []), ("ss_ticket_number", "ss_item_sk"), single_tick),
        }
        ticks = sorted(set().union(*[n.keys() for n in nets.values()]))
        for tick in ticks:
            at = as_of or tick + dt.timedelta(minutes=1)
            self._soft(self.silver_c, nets["customer_changes"].get(tick, {}), silver_customer)
            self._soft(self.silver_s, nets["store_changes"].get(tick, {}), silver_store)
            self._soft(self.silver_i, nets["item_changes"].get(tick, {}), silver_item)
            touched_sales = nets["store_sales_changes"].get(tick, {})
            for key, r in touched_sales.items():
                if r["_action"] != "DELETE" and valid_sale(r):
                    self.silver_ss[key] = [silver_sale(r)]
                elif key in self.silver_ss:
                    for s in self.silver_ss[key]:
                        s["is_deleted"] = True
            self._scd2(self.dim_c, self.silver_c, nets["customer_changes"].get(tick, {}), "customer_id", CUSTOMER_COMPARE, at)
            self._scd2(self.dim_s, self.silver_s, nets["store_changes"].get(tick, {}), "store_id", STORE_COMPARE, at)
            for (k,) in nets["item_changes"].get(tick, {}):
                s = self.silver_i.get(k)
                if s is not None and not s["is_deleted"]:
                    self.dim_i[k] = {c: v for c, v in s.items() if c != "is_deleted"}
                else:
                    self.dim_i.pop(k, None)
            cust_keys = {v["customer_id"] for v in self.dim_c}
            store_keys = {v["store_id"] for v in self.dim_s}
            for key in touched_sales:
                ss = self.silver_ss.get(key, [])
                if not ss or all(s["is_deleted"] for s in ss):
                    self.fact.pop(key, None)
                    continue
                s = ss[0]
                miss = (s["customer_id"] not in cust_keys, s["item_id"] not in self.dim_i, s["store_id"] not in store_keys)
                if any(miss):
                    self.fact.pop(key, None)
                    self.tick_orphans.append(
                        {"tick_start": tick, "ticket_number": key[0], "item_id": key[1], "customer_id": s["customer_id"],
                         "store_id": s["store_id"], "missing_customer": miss[0], "missing_item": miss[1], "missing_store": miss[2]}
                    )
                else:
                    self.fact[key] = [fact_row(s)]

    @staticmethod
    def _soft(silver: dict, nets: dict, project) -> None:
        for (k,), r in nets.items():
            if r["_action"] == "DELETE":
                if k in silver:
                    silver[k]["is_deleted"] = True
            else:
                silver[k] = project(r)

    @staticmethod
    def _scd2(dim: list, silver: dict, nets: dict, key: str, compare, at) -> None:
        for (k,) in nets:
            s = silver.get(k)
            cur = [v for v in dim if v[key] == k and v["current_flag"]]
            cur = cur[0] if cur else None
            if s is None or s["is_deleted"]:
                if cur is not None:
                    cur["to_dt"], cur["current_flag"] = at, False
                continue
            if cur is None or any(cur[c] != s[c] for c in compare):
                if cur is not None:
                    cur["to_dt"], cur["current_flag"] = at, False
                dim.append(version_of(s, at))

    def tables(self) -> dict[str, list[dict]]:
        return {
            "silver_customer": list(self.silver_c.values()),
            "silver_store": list(self.silver_s.values()),
            "silver_item": list(self.silver_i.values()),
            "silver_store_sales": [s for ss in self.silver_ss.values() for s in ss],
            "dim_customer": self.dim_c,
            "dim_store": self.dim_s,
            "dim_item": list(self.dim_i.values()),
            "fact_store_sales": [f for fs in self.fact.values() for f in fs],
            "tick_orphans": self.tick_orphans,
        }


def feeds(src: str, names=("customer_changes", "store_changes", "item_changes", "store_sales_changes")) -> dict:
    return {n: rows(f"{src}/{n}.parquet") for n in names}
