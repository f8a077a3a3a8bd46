"""DataFrame -> DataFrame operators: series selection, update settling, bars,
cursors and audits."""
