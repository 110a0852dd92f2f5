"""DataFrame transformations: relations, features, rankings and audits."""
