"""vitrine: marketplace analytics on Spark.

Nine transactional source tables (orders, items, payments, reviews, customers,
sellers, products, zip geolocation and a category translation) are refined
through a raw layer (bronze), a cleaned layer of dimensions and facts (silver)
and an analytical layer of marts (gold), plus data-quality profiles and
dashboard queries over the marts.

Every builder is a function from DataFrames to a DataFrame made of Spark's own
expressions, so Catalyst plans the whole job; I/O lives at the edges in
``vitrine.sources`` and ``vitrine.jobs``.
"""

__version__ = "0.1.0"
