"""Row operators: JSON records, cleaning, merging, key order, comparisons and sketches."""
