"""Common first names by gender and script, from English, German, French, Spanish, Italian, Portuguese, Dutch,
Scandinavian, Polish, Czech, Turkish, Russian, Ukrainian and Greek.

Names that are far more often a month or a place (April, June, Georgia, Virginia, Florence, Paris, Austin, Sydney) are
left out.  A name stands in one list only, so that exchanging names within a list stays one to one.
"""

from __future__ import annotations

WOMEN = """
anna maria julia laura sarah emma sophie claire marie elena lucia carmen isabel mary linda susan karen lisa nancy emily
jennifer patricia elizabeth barbara jessica margaret betty sandra ashley kimberly donna carol michelle amanda melissa deborah
stephanie rebecca sharon cynthia kathleen amy shirley angela helen brenda pamela nicole samantha katherine christine debra
rachel carolyn janet catherine heather diane ruth joyce victoria kelly christina lauren joan evelyn judith olivia martha cheryl
megan andrea hannah jacqueline ann jean alice gloria teresa sara janice kathryn doris grace judy abigail marilyn amber danielle
brittany diana natalie sophia rose isabella alexis kayla charlotte jane lucy ellen molly erin anne zoe chloe ella mia amelia ava
harriet fiona gemma holly louise tracy wendy tina sheila sally annie audrey bonnie caroline claudia crystal dorothy edith eleanor
erica esther eva gail gillian hazel heidi irene jill jenny josephine joanna joanne juliet katie kate kathy kristen leah lillian
lori lynn marjorie maureen monica naomi norma paula peggy penelope phyllis priya rita roberta robin rosemary sylvia tara theresa
tiffany valerie vanessa vera veronica vivian yvonne
ursula monika petra sabine renate helga brigitte ingrid erika gisela susanne gabriele birgit martina kerstin silke anja katrin
katharina johanna lena lea leonie luisa franziska nadine stefanie sandra tanja ulrike ute heike angelika elke bettina cornelia
christa hildegard ilse inge karin jutta marlene mareike annika anke antje greta frieda clara ida mathilda svenja jana nele
nathalie isabelle sylvie catherine martine françoise monique nicole jacqueline jeanne valérie valerie sandrine céline celine
aurélie aurelie émilie emilie camille manon léa inès ines chloé amélie élodie elodie hélène helene véronique veronique brigitte
chantal christelle delphine dominique geneviève pauline mathilde juliette margaux océane virginie laurence agnès
ana maría josefa isabela dolores pilar teresa rosa cristina marta lucía paula sofía sofia alba sara rocío mercedes raquel
beatriz silvia irene patricia montserrat encarnación concepción ángela angelina yolanda inmaculada verónica natalia gabriela
valentina camila daniela mariana alejandra fernanda adriana lorena ximena guadalupe juana catalina consuelo esperanza
giulia francesca chiara federica alessandra valeria giovanna simona elisa paola roberta giorgia martina stefania ilaria
antonella rosanna ornella serena michela caterina lucrezia bianca ginevra aurora beatrice
joana inês catarina mariana margarida leonor matilde fátima raquel luísa letícia juliana aline bruna larissa vitória luana
anneke marieke femke sanne lotte fleur johanna wilhelmina maaike saskia marloes esther lieke
astrid ingeborg sigrid solveig kirsten mette hanne linnea elin karin maja ebba freja signe kristina birgitta annika
agnieszka katarzyna małgorzata ewa joanna magdalena krystyna zofia barbara aleksandra monika beata dorota jadwiga halina
jana hana lenka tereza kateřina eliška zuzana petra ayşe fatma emine hatice zeynep elif merve esra büşra
aisha fatima khadija leila layla mariam yasmin noor amina zainab deepa anjali kavita sunita pooja neha divya lakshmi
yuki yoko keiko sakura akiko mei svetlana olga irina tatiana natasha ekaterina anastasia oksana ludmila yulia galina
"""

MEN = """
john james robert michael david peter paul thomas martin hans pierre juan luis carlos jose mark daniel lucas simon
william richard joseph charles christopher matthew anthony donald steven andrew kenneth joshua kevin brian george timothy ronald
edward jason jeffrey ryan jacob gary nicholas eric jonathan stephen larry justin scott brandon benjamin samuel gregory alexander
patrick frank raymond jack dennis jerry tyler aaron adam nathan henry zachary douglas kyle noah ethan jeremy walter christian
keith roger terry harry sean gerald carl dylan arthur lawrence albert joe jesse bryan billy bruce willie gabriel alan eugene
louis wayne ralph roy vincent russell philip phillip bobby johnny bradley oliver liam mason logan elijah owen oscar leo theodore
graham nigel trevor colin derek stuart gordon duncan craig neil ian gareth callum connor angus hugh geoffrey gavin barry clive
alfred andy anton arnold bernard bill bob brett calvin cameron chad chris clifford clinton craig curtis dan darren dave dean
derrick don earl eddie edgar edwin ernest evan felix fred frederick glenn greg harold herbert herman howard isaac ivan jay jeff
jim jimmy joel jon julian karl ken kurt lee leonard lewis lloyd marcus marvin matt maurice max melvin mike mitchell norman
pete ray rick rodney ron ross sam sebastian shane shawn sidney stanley steve ted tim todd tom tony troy victor warren wesley
klaus jürgen günter günther wolfgang horst manfred uwe dieter heinz werner helmut gerhard bernd rolf rainer jörg stefan stephan
andreas matthias markus tobias florian fabian jan jonas lukas leon finn tim niklas moritz philipp maximilian johannes franz josef
heinrich friedrich wilhelm otto ernst holger torsten thorsten ralf sven olaf ingo dirk volker detlef armin anton erik
jacques philippe alain bernard christophe laurent nicolas frédéric frederic éric stéphane stephane olivier françois francois
gérard gerard marcel andré andre rené rene guillaume julien mathieu matthieu maxime antoine alexandre hugo théo jules gabriel
raphaël étienne etienne sébastien thierry yves gilles didier pascal bruno fabrice jérôme jerome cédric benoît xavier gaston
antonio josé manuel francisco javier ángel miguel rafael pedro jesús alejandro fernando sergio pablo jorge alberto álvaro alvaro
diego adrián adrian raúl raul enrique ramón ramon vicente andrés andres joaquín joaquin eduardo roberto ricardo gonzalo ignacio
marcos óscar rubén ruben iván víctor hector héctor guillermo emilio esteban felipe gustavo mateo rodrigo salvador tomás agustín
giuseppe giovanni mario luigi francesco angelo vincenzo pietro salvatore carlo franco domenico bruno paolo michele giorgio aldo
marco matteo lorenzo alessandro riccardo davide simone federico stefano fabio massimo claudio enrico nicola dario
joão joao paulo rui nuno tiago duarte gonçalo bernardo vasco henrique thiago leandro renato flávio márcio otávio caio vinícius
pieter willem kees jeroen maarten bram daan sander joost wouter hendrik cornelis gerrit dirk ruud
lars anders erik nils olof gustav björn magnus henrik søren jens niels mikkel rasmus kjell ole håkon sigurd leif mattias
piotr krzysztof andrzej tomasz paweł jan michał marcin jakub adam łukasz grzegorz wojciech stanisław zbigniew mateusz
jiří petr pavel tomáš martin jaroslav zdeněk václav mehmet mustafa ahmet ali hüseyin hasan murat emre burak
mohammed muhammad mohamed ahmed omar hassan ibrahim youssef khalid abdul tariq bilal raj rahul amit sanjay vijay anil suresh arjun
hiroshi takashi kenji satoshi wei sergei sergey dmitri dmitry alexei vladimir mikhail nikolai igor oleg boris yuri andrei pavel
"""

WOMEN_CYRILLIC = """
анна мария елена ольга наталья ирина татьяна светлана екатерина юлия анастасия дарья александра людмила галина марина валентина
надежда любовь вера нина лариса тамара оксана алина ксения виктория полина софья софия елизавета алёна алена евгения кристина
валерия вероника яна диана маргарита раиса зоя лидия инна жанна алла антонина зинаида варвара василиса арина ульяна милана
снежана наталия олена оксана ірина тетяна наталія юлія катерина марія світлана людмила
"""

MEN_CYRILLIC = """
иван сергей алексей дмитрий андрей михаил николай владимир павел олег александр евгений максим артём артем денис антон игорь юрий
виктор константин роман кирилл илья никита егор даниил виталий вячеслав станислав анатолий валерий борис григорий геннадий леонид
пётр петр василий фёдор федор степан семён тимофей матвей арсений глеб марк лев руслан тимур вадим эдуард аркадий яков
георгий ярослав святослав богдан тарас олександр сергій андрій микола володимир дмитро михайло петро юрій віктор ігор
"""

WOMEN_GREEK = "μαρία ελένη αικατερίνη βασιλική σοφία αγγελική γεωργία δήμητρα κωνσταντίνα παναγιώτα ιωάννα χριστίνα άννα ειρήνη"
MEN_GREEK = "γεώργιος γιώργος δημήτρης δημήτριος κωνσταντίνος κώστας ιωάννης γιάννης νικόλαος νίκος παναγιώτης χρήστος βασίλης"


def each_in_one_list(*lists: str) -> tuple[list[str], ...]:
    """The names of every list in their order, without those that came before."""
    seen: set[str] = set()
    return tuple([name for name in names.split() if not (name in seen or seen.add(name))] for names in lists)


FIRST_NAMES = each_in_one_list(WOMEN, MEN, WOMEN_CYRILLIC, MEN_CYRILLIC, WOMEN_GREEK, MEN_GREEK)
