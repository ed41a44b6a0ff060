"""Column-level building blocks: text cutting, regex guards, XML fields and keys."""
