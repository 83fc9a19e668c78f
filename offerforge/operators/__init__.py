"""DataFrame operators: extraction, links, filters, dedupe, catalog merge, storefront."""
