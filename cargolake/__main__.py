from cargolake.cli import main

main()
