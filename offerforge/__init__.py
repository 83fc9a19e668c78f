"""offerforge: turn stored shop responses into a clean, current product catalog with Spark.

The package is a set of plain DataFrame-to-DataFrame functions:

* ``sources``   – reading stored pages, the catalog, crawl state; writing feeds and tables.
* ``functions`` – column expressions (money, text, URLs, HTML tidy + XPath helpers).
* ``operators`` – extraction of offers and links, filters, dedupe, catalog merge, storefront payloads.
* ``plans``     – whole jobs composed from the operators (nightly crawl, one-site crawl, frontier ...).
* ``streaming`` – the same jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    # Python UDFs of this package are pickled with their code, so executors run them without
    # having the package installed or on their path.
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
