"""DataFrame-to-DataFrame transformations that neither depend on storage paths nor modify tables.

Most are lazy and only build a query plan. Those that reuse an intermediate result, or need its size, materialize it
eagerly in shared scratch storage.
"""
