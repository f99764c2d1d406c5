$1 IN ('OWNER', 'USER', 'STACK', 'AUTOMATOR', 'OPERATOR', 'SYSTEM')
