"""DataFrame -> DataFrame transforms over recall records.

Each function keeps unknown columns, so they chain with ``DataFrame.transform``.

Modules: ``typing`` (text to INT and DATE), ``cleaning`` (country, state,
defaults), ``enrichment`` (duration, risk flag, locations), ``marts``,
``periods`` (date ranges, month windows), ``paging`` (pages, ranks),
``counts``, ``sets``, ``versions`` (latest rows, upserts, version changes),
``quality`` (validation, profiles), ``reports`` (grouped reports over current
recalls), ``sketches``, ``entities`` (connected components of firms),
``models``, ``textmining``, ``service`` (stored service answers) and
``publishing`` (publish decisions).
"""
