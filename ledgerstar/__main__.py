from ledgerstar.cli import main

raise SystemExit(main())
