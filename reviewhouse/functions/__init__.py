"""Column expressions and small building blocks: cleaning rules, histograms and global positions."""
