"""feedlens: Spark jobs that validate, audit and report on raw social-media feeds.

A feed is a table of raw JSON lines (one post per line, as a streaming
collector writes them). The package turns those lines into a typed posts
table plus a quarantine of rejected lines, names each post's language
through a code lookup, and builds the reports a data team runs over it:
per-language counts, rankings, undetermined shares, audits, account
profiles, retweet-graph analytics and approximate sketches.

Every function is a lazy DataFrame-to-DataFrame transformation unless its
docstring says it writes output; Catalyst plans the work.
"""

UNDETERMINED = "Undetermined"
