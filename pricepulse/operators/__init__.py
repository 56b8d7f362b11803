"""DataFrame -> DataFrame operators of the catalog job, for ``df.transform``."""
