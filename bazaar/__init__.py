"""bazaar: a Spark-native retail warehouse.

Raw monthly drops from a store ERP and a CRM land in a bronze layer, are
cleansed and promoted into silver tables (upserts, product price history and
an append-only sales fact), and are exposed as a gold star schema with
exploration, ranking, trend, segmentation and report jobs on top.

Every job is a DataFrame plan: Catalyst and adaptive execution pick the
physical strategy, and nothing is collected to the driver except small
bounded metadata (drop names, load-log events, partition offsets).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
