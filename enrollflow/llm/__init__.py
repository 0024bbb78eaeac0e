"""Text corpus preparation for training language models, as Spark jobs.

Each module holds one operation on tables of documents, conversations, pages or vectors:

* ``chat``           conversations as budgeted training windows with loss masks
* ``token_counts``   token counts through a cache of content digests
* ``vector_dedup``   near-duplicate embeddings by collision counting on projections
* ``url_filter``     URL rules and a per-host tree of path templates
* ``ngram_join``     near-duplicate texts by shingle Jaccard similarity
* ``quality``        quality scores from random-indexing word vectors
* ``line_dedup``     lines repeated across documents
* ``decontaminate``  benchmark items inside documents
* ``packing``        documents packed into fixed-length token sequences
* ``licenses``       licence notices inside documents
* ``chat_repair``    conversations brought into order with the fewest edits
* ``collocations``   phrases whose words belong together, for each language
* ``vector_search``  nearest neighbours by inner product

``queries`` applies them to a folder of parquet tables.
"""
