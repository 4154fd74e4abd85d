"""Graph analysis of postings between accounts: connected components, centrality and propagation of suspect funds."""
