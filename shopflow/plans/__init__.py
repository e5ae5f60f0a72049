"""Whole jobs over a folder of shop tables, one function per named query.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.  The
folder holds ``purchase_msgs``, ``shipment_msgs``, ``reorder_msgs``,
``feed_msgs``, ``shop_items`` and ``supplier_quotes`` as parquet.
"""
