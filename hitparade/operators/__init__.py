"""DataFrame -> DataFrame building blocks; chain them with ``df.transform``."""
