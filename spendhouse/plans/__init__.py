"""End-to-end plans: the two pipelines, the extract refresh and the published queries."""
