$1 IN ('sent', 'delivered', 'read', 'failed', 'deleted')
