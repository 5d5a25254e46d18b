"""Jobs over text corpora: copies, near copies, mixing, sharding, scoring and encoding."""
