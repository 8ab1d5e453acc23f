"""vitrine: product catalogues from captured shop data, as Spark jobs.

Two shops are read from captured tables (an HTML shop's listing and product
pages, a JSON shop's search and detail responses with gallery pages),
turned into product records and rejects, exchanged as CSV and rendered into
balanced, self-contained HTML catalogue pages.
"""
