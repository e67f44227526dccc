"""tidemark: building a retail analytics warehouse on Spark and keeping it current.

Sources are sampled and enriched into bronze, cleaned into silver and modelled into a gold star
schema; change feeds keep silver (soft-delete upserts) and gold (type 2 and type 1 dimensions,
sales fact) current, in batch or with Structured Streaming.
"""
